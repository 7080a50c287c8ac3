"""Input rows for the tests. All people, records and corrupted values are synthetic."""

import random
from datetime import date, datetime, timedelta

parse_datetime = datetime.fromisoformat
parse_date = date.fromisoformat


def make_patient(
    patient_id, birth_date="1970-01-01", sex="F", city="Santos", risk="low"
):
    return (
        patient_id,
        parse_date(birth_date),
        sex,
        city,
        risk,
        parse_date("2024-01-01"),
    )


def make_encounter(
    encounter_id,
    patient_id,
    admitted_at,
    discharged_at=None,
    kind="outpatient",
    line="surgery",
    **overrides,
):
    timestamps = (
        parse_datetime(admitted_at),
        parse_datetime(discharged_at or admitted_at),
    )
    return (
        encounter_id,
        patient_id,
        kind,
        line,
        *timestamps,
        overrides.get("code", "I10"),
        overrides.get("outcome", "home"),
    )


def make_lab_order(
    lab_order_id,
    encounter_id,
    patient_id,
    ordered_at,
    status="normal",
    lab_test="crp",
    value=1.0,
):
    return (
        lab_order_id,
        encounter_id,
        patient_id,
        parse_datetime(ordered_at),
        lab_test,
        value,
        status,
    )


def make_claim(
    claim_id, encounter_id, patient_id, amount, denied=0, payer="commercial"
):
    return (claim_id, encounter_id, patient_id, payer, amount, denied)


def make_message(message_id, sent_at, record):
    """Build a feed row from a record, serializing the record's dates and timestamps as strings."""
    return (
        message_id,
        parse_datetime(sent_at),
        *(str(value) if isinstance(value, date) else value for value in record),
    )


def make_boundary_dataset():
    """Build three patients with records on both sides of every threshold in the mart's rules."""
    return {
        "src_patients": [
            make_patient("P1", "1970-01-01", "F", "Santos", "low"),
            make_patient("P2", "1961-01-01", "M", "Osasco", "high"),
            make_patient("P3", "2025-01-01", "F", "Campinas", "moderate"),
        ],
        "src_encounters": [
            make_encounter(
                "E01",
                "P1",
                "2025-01-01 08:00",
                "2025-01-01 09:12",
                "outpatient",
                "primary_care",
            ),
            make_encounter(
                "E02",
                "P1",
                "2025-01-02 22:00",
                "2025-01-03 04:00",
                "emergency",
                "emergency",
            ),
            make_encounter(
                "E03",
                "P1",
                "2025-02-02 09:00",
                "2025-02-02 10:00:00.5",
                "outpatient",
                "cardiology",
            ),
            make_encounter(
                "E04",
                "P1",
                "2025-03-05 08:00",
                "2025-03-05 12:00",
                "emergency",
                "emergency",
            ),
            make_encounter(
                "E05",
                "P1",
                "2025-03-05 13:00",
                "2025-03-08 13:00",
                "inpatient",
                "cardiology",
            ),
            make_encounter(
                "E06",
                "P1",
                "2025-03-20 09:00",
                "2025-03-20 10:00",
                "outpatient",
                "cardiology",
            ),
            make_encounter(
                "E07",
                "P2",
                "2025-01-10 10:00",
                "2025-01-20 10:00",
                "inpatient",
                outcome="death",
            ),
            make_encounter(
                "E08",
                "P2",
                "2025-01-15 09:00",
                "2025-01-15 10:30",
                "outpatient",
                "oncology",
            ),
            make_encounter(
                "E09",
                "P3",
                "2025-02-10 15:00",
                "2025-02-10 16:00",
                "outpatient",
                "primary_care",
            ),
            make_encounter(
                "E10",
                "P3",
                "2025-02-10 07:00",
                "2025-02-10 09:00",
                "emergency",
                "emergency",
            ),
        ],
        "src_lab_orders": [
            make_lab_order("L1", "E01", "P1", "2025-01-01 08:00", "normal"),
            make_lab_order("L2", "E02", "P1", "2025-01-02 22:00", "critical"),
            make_lab_order("L3", "E05", "P1", "2025-03-05 13:00", "low"),
            make_lab_order("L4", "E07", "P2", "2025-01-10 10:00", "high"),
            make_lab_order("L5", "E07", "P2", "2025-01-10 10:00", "HIGH"),
        ],
        "src_claims": [
            make_claim("C01", "E01", "P1", 250.50),
            make_claim("C02", "E02", "P1", 1800.00, denied=1),
            make_claim("C04", "E04", "P1", 1500.25),
            make_claim("C05", "E05", "P1", 15000.00),
            make_claim("C06", "E06", "P1", 200.00),
            make_claim("C07", "E07", "P2", 44000.00),
            make_claim("C08", "E08", "P2", 1000.00),
            make_claim("C09", "E09", "P3", 44000.00),
            make_claim("C10", "E10", "P3", 999.99),
        ],
    }


EDGE_CASE_STRINGS = (
    "",
    " ",
    " padded ",
    "NULL",
    "\\N",
    "#first",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "windows\r\nlines\r",
    "S\u00e3o Paulo",
    "Sa\u0303o Paulo",
    "\uffff",
    "\U0001f3e5",
)
INVALID_TIMESTAMPS = (
    "",
    "n/a",
    "17/03/2025 09:30:00",
    "2025-02-30 09:30:00",
    "2025-13-01 09:30:00",
    "2025-03-01 24:00:00",
    "2025-03-01 23:59:60",
    "0000-01-01 00:00:00",
    "2025-03-01T09:30:00",
    "2025-03-01 09:30",
    "2025-03-01 09:30:00Z",
    "2025-03-01 09:30:00\n",
    "2025-03-01 09:30:00.",
    "2025-03-01 09:30:00.1234567",
    " 2025-03-01",
    "2025-3-1",
    "2025-02-29",
)


def make_messy_dataset(seed=7):
    """Generate a small hospital dataset with every data quality issue the schemas allow.

    Keys are skewed: one patient and one encounter each account for a third of the referencing rows.
    Timestamps come from a coarse grid around a daylight saving transition, so ties and boundary values
    are common. Includes orphan records, duplicates, negative lengths of stay, multiple claims per
    encounter, half-cent amounts, and ids whose lexicographic and numeric order differ.
    """
    rng = random.Random(seed)

    def sample_value(common_values, edge_cases=EDGE_CASE_STRINGS):
        return rng.choice(edge_cases if rng.random() < 0.1 else common_values)

    def sample_skewed_id(prefix, count):
        return (
            f"{prefix}0" if rng.random() < 1 / 3 else f"{prefix}{rng.randrange(count)}"
        )

    def sample_patient_id():
        return sample_value(
            [sample_skewed_id("P", 66)], ("", "p1", "\uffff", "\U0001f3e5")
        )

    def sample_timestamp():
        days = rng.choice(
            (0, 0, 1, 2, 29, 30, 31, 61, 364, 365, rng.randrange(-400, 200))
        )
        return parse_datetime("2025-03-08 02:30") + timedelta(
            days, hours=rng.choice((0, 0, 3.5, 21.5))
        )

    def generate_patient(patient_id):
        birth_date = sample_value(
            [parse_date("1940-01-01") + timedelta(rng.randrange(30000))],
            (parse_date("1900-01-01"), parse_date("2090-05-01")),
        )
        sex = sample_value("FM", ("f", " M ", "\tF", ""))
        risk = sample_value(("low", "moderate", "high", "complex"))
        return (
            patient_id,
            birth_date,
            sex,
            rng.choice(EDGE_CASE_STRINGS),
            risk,
            parse_date("2024-01-01"),
        )

    def generate_encounter(encounter_id):
        admitted_at = sample_timestamp()
        stay_seconds = sample_value(
            (0, 18, 17.999999, 3 * 3600, 86400, 86400.000001, 9 * 86400),
            (-18, -86400, -29 * 86400),
        )
        return (
            encounter_id,
            sample_patient_id(),
            sample_value(
                ("outpatient", "emergency", "inpatient"),
                ("Inpatient", "emergency ", "\u0130npatient"),
            ),
            sample_value(
                ("cardiology", "oncology", "surgery", "emergency"), ("", "Surgery")
            ),
            admitted_at,
            admitted_at + timedelta(seconds=stay_seconds),
            sample_value(("I10", "E11", "J18")),
            sample_value(
                ("home", "home", "home_health", "transfer"), ("death", "death", "DEATH")
            ),
        )

    def generate_lab_order(lab_order_id):
        status = sample_value(
            ("normal", "normal", "high", "low", "critical"), ("HIGH", " low", "pending")
        )
        lab_test = sample_value(("crp", "cbc"), ("CRP", "rare"))
        value = rng.choice((-1.0, 0.0, 4.5, 5.0, 5.01, 11.0, 9000.0))
        return (
            lab_order_id,
            sample_skewed_id("E", 440),
            sample_patient_id(),
            sample_timestamp(),
            lab_test,
            value,
            status,
        )

    def generate_claim(claim_id):
        amount = rng.choice(
            (0.0, 1.005, -2.675, 0.004, 180.0, 9500.555, 22500.0, 44999.99, 44999.995)
        )
        payer = sample_value(("commercial", "medicare"), ("", "Medicare"))
        return (
            claim_id,
            sample_skewed_id("E", 440),
            sample_patient_id(),
            payer,
            amount,
            sample_value((0, 0, 1), (9,)),
        )

    def corrupt_record(record):
        field_index = rng.randrange(len(record))
        invalid_values = [None]
        if isinstance(record[field_index], float):
            invalid_values += [float("nan"), float("inf"), float("-inf")]
        if isinstance(record[field_index], date):
            invalid_values += INVALID_TIMESTAMPS
        return (
            *record[:field_index],
            rng.choice(invalid_values),
            *record[field_index + 1 :],
        )

    def generate_feed(record_factory, source_records, prefix, id_count, num_messages):
        rows = []
        for message_id in rng.sample(range(10 * num_messages), num_messages):
            record = sample_value(
                [record_factory(sample_skewed_id(prefix, id_count))], source_records[:3]
            )
            sent_at = sample_timestamp() + timedelta(hours=72)
            row = make_message(
                message_id,
                str(sent_at),
                corrupt_record(record) if rng.random() < 0.25 else record,
            )
            rows += [row] * sample_value([1], (2, 5))
        return rng.sample(rows, len(rows))

    patients = [
        generate_patient(patient_id)
        for patient_id in (*(f"P{n}" for n in range(60)), "", "\uffff", "\U0001f3e5")
    ]
    encounters = [generate_encounter(f"E{n}") for n in range(380)]
    encounters += [(f"E{n}", *rng.choice(encounters)[1:]) for n in range(380, 400)]
    lab_orders = [generate_lab_order(f"L{n}") for n in range(500)]
    claims = [generate_claim(f"C{n}") for n in range(350)]
    tables = {
        "src_patients": patients,
        "src_encounters": encounters,
        "src_lab_orders": lab_orders,
        "src_claims": claims,
        "feed_patients": generate_feed(generate_patient, patients, "P", 64, 90),
        "feed_encounters": generate_feed(generate_encounter, encounters, "E", 500, 200),
        "feed_lab_orders": generate_feed(generate_lab_order, lab_orders, "L", 600, 200),
        "feed_claims": generate_feed(generate_claim, claims, "C", 450, 200),
        "lab_ranges": [("crp", 0.0, 5.0), ("cbc", 4.5, 11.0)],
    }
    for entity_name, *feed_args in (
        ("patients", generate_patient, patients, "P", 66, 30),
        ("encounters", generate_encounter, encounters, "E", 500, 80),
        ("lab_orders", generate_lab_order, lab_orders, "L", 600, 40),
        ("claims", generate_claim, claims, "C", 450, 40),
    ):
        # Late arrivals, messages sent on the last day, duplicates, and reused message ids with a different payload.
        last_day, earlier_messages = (
            parse_datetime("2026-07-28"),
            tables[f"feed_{entity_name}"],
        )
        new_messages = [
            (9000 + row[0], last_day if row[0] % 4 == 0 else row[1], *row[2:])
            for row in generate_feed(*feed_args)
        ]
        resent_by_id = {
            row[0]: (*row[:3], *rng.choice(new_messages)[3:]) if row[0] % 2 else row
            for row in rng.sample(earlier_messages, 20)
        }
        tables[f"later_{entity_name}"] = new_messages + list(resent_by_id.values())
    return tables
