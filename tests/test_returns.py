"""Test emergency revisits and post-discharge follow-up against hand-calculated results."""

from caretrail.operators.returns import emergency_revisits, post_discharge_followup
from tests.datasets import make_encounter
from tests.support import collect_rows

NON_HOME_DISPOSITIONS = (
    "death",
    "DEATH",
    "transfer",
    "hospice",
    "left_early",
    "Home",
    "",
)
END_OF_DATA_ENCOUNTER = make_encounter(
    "last", "someone else", "2025-03-31 12:00", kind="other"
)


def build_patient_scenarios(tables_of, index_type, next_type, *scenarios):
    """Build encounters for one patient per (discharge time, disposition, next visit time or None) scenario."""
    rows = [END_OF_DATA_ENCOUNTER]
    for i, (discharged_at, disposition, next_visit_at) in enumerate(scenarios):
        rows.append(
            make_encounter(
                f"A{i}", f"P{i}", discharged_at, kind=index_type, outcome=disposition
            )
        )
        if next_visit_at:
            rows.append(
                make_encounter(
                    f"B{i}", f"P{i}", next_visit_at, kind=next_type, outcome="transfer"
                )
            )
    return tables_of(src_encounters=rows)["src_encounters"]


def test_emergency_revisits(tables_of):
    encounters = build_patient_scenarios(
        tables_of,
        "emergency",
        "emergency",
        ("2025-01-10 08:00", "home", "2025-01-13 08:00"),  # Revisit at exactly 72 hours
        ("2025-01-10 08:00", "home_health", "2025-01-13 08:00:00.000001"),
        (
            "2025-01-10 08:00",
            "home",
            "2025-01-10 08:00",
        ),  # Duplicate entry, not a revisit
        *(
            ("2025-01-10 08:00", disposition, "2025-01-11 08:00")
            for disposition in NON_HOME_DISPOSITIONS
        ),
        (
            "2025-03-28 12:00",
            "home",
            None,
        ),  # The 72-hour window ends at the last timestamp in the data
        ("2025-03-28 12:01", "home", None),
        ("2025-03-29 12:00", "home", "2025-03-30 12:00"),
    )
    assert sorted(collect_rows(emergency_revisits(encounters))) == [
        ("2025-01", 3, 1, 0.3333),
        ("2025-03", 1, 0, 0.0),
    ]


def test_post_discharge_followup(tables_of):
    encounters = build_patient_scenarios(
        tables_of,
        "inpatient",
        "outpatient",
        ("2025-01-10 08:00", "home", "2025-01-10 09:00"),  # Same-day follow-up
        ("2025-01-10 08:00", "home_health", "2025-01-24 23:59"),  # Follow-up on day 14
        (
            "2025-01-10 23:59",
            "home",
            "2025-01-25 00:00",
        ),  # Day 15, outside the follow-up window
        *(
            ("2025-01-10 08:00", disposition, "2025-01-11 08:00")
            for disposition in NON_HOME_DISPOSITIONS
        ),
        ("2025-03-17 23:00", "home", None),  # Day 14 is the last date in the data
        ("2025-03-18 00:00", "home", None),
        ("2025-03-20 00:00", "home", "2025-03-21 00:00"),
    )
    assert collect_rows(post_discharge_followup(encounters)) == [
        ("surgery", 4, 2, 0.5, 7.0)
    ]
