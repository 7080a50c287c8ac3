"""Tests for care pathways, patient linkage, care path outlook and comorbidity against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest

from caretrail.models.krylov import ConvergenceError
from caretrail.models.outlook import care_path_outlook
from caretrail.operators.comorbidity import diagnosis_comorbidity
from caretrail.operators.linkage import find_linked_patient_groups
from caretrail.operators.pathways import care_pathways
from tests import datasets
from tests.datasets import make_claim, make_encounter
from tests.support import collect_rows


def group_encounters_by_patient(encounters):
    by_patient = defaultdict(list)
    for row in sorted(encounters, key=lambda row: (row[4], row[0])):
        by_patient[row[1]].append(row)
    return list(by_patient.values())


def test_pathways_count_distinct_patients_with_inclusive_min_support(messy):
    histories = group_encounters_by_patient(
        datasets.make_messy_dataset()["src_encounters"]
    )
    pathway_counts = Counter(
        pathway
        for history in histories
        for pathway in set(combinations([row[3] for row in history], 3))
    )
    min_count = sorted(pathway_counts.values())[-20]
    actual_df = care_pathways(
        messy["src_encounters"], min_support=(min_count - 0.5) / len(histories)
    )
    assert {row[:3]: row[3] for row in collect_rows(actual_df)} == {
        pathway: n for pathway, n in pathway_counts.items() if n >= min_count
    }


def test_long_chain_of_links_forms_one_connected_component(tables_of):
    chain = [f"P{number:03d}" for number in random.Random(3).sample(range(100), 100)]
    edges = [*pairwise(chain), ("Q2", "Q1"), ("Q1", "Q2")]
    tables = tables_of(
        src_encounters=[
            make_encounter(f"E{n}", src_id, "2025-01-01")
            for n, (src_id, _) in enumerate(edges)
        ],
        src_claims=[
            make_claim(f"C{n}", f"E{n}", dst_id, 1.0)
            for n, (_, dst_id) in enumerate(edges)
        ],
    )
    expected = {
        (patient_id, "P000", 100, 1 if patient_id in (chain[0], chain[-1]) else 2)
        for patient_id in chain
    }
    assert sorted(collect_rows(find_linked_patient_groups(tables))) == sorted(
        expected | {("Q1", "Q1", 2, 1), ("Q2", "Q1", 2, 1)}
    )


def solve_linear_system(encounters):
    code_to_index = {code: i for i, code in enumerate({row[6] for row in encounters})}
    matrix = np.zeros((len(code_to_index), len(code_to_index)))
    rhs = np.zeros((len(code_to_index), 2))
    for history in group_encounters_by_patient(encounters):
        for row, next_row in pairwise([*history, None]):
            i = code_to_index[row[6]]
            matrix[i, i] += 1
            if row[7] == "death":
                rhs[i, 1] += 1
            elif next_row:
                rhs[i, 0] += 1
                matrix[i, code_to_index[next_row[6]]] -= 1
    return dict(zip(code_to_index, np.linalg.solve(matrix, rhs)))


def assert_matches_exact_solution(actual, encounters, tolerance=1e-8):
    expected = solve_linear_system(encounters)
    assert {row[0]: row[1] for row in actual} == Counter(row[6] for row in encounters)
    for code, _, *values in actual:
        assert values == pytest.approx(expected[code], abs=tolerance)


def test_outlook_matches_exact_solution_and_removes_intermediate_checkpoints(
    spark, messy
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    assert_matches_exact_solution(
        collect_rows(care_path_outlook(messy["src_encounters"])),
        datasets.make_messy_dataset()["src_encounters"],
    )
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers) == 2


def test_outlook_converges_on_long_history_with_thousands_of_codes(tables_of):
    rng = random.Random(0)
    encounters = [
        make_encounter(f"E{n:05d}", "P0", "2025-01-01", code=f"W{rng.randrange(3000)}")
        for n in range(6600)
    ]
    encounters += [
        make_encounter(
            f"F{n:05d}",
            f"P{n // 3}",
            "2025-01-01",
            code=f"C{rng.randrange(800)}",
            outcome=outcome,
        )
        for n, outcome in enumerate(rng.choices(["home", "death"], [50, 1], k=6000))
    ]
    actual = collect_rows(
        care_path_outlook(
            tables_of(src_encounters=encounters)["src_encounters"], max_rounds=40
        )
    )
    assert len(actual) > 3400
    assert_matches_exact_solution(actual, encounters, tolerance=1e-7)


def test_outlook_raises_if_not_converged_within_max_rounds(messy):
    with pytest.raises(ConvergenceError, match="within 1 rounds"):
        care_path_outlook(messy["src_encounters"], max_rounds=1)


def test_outlook_converges_on_long_chain_of_rare_codes(tables_of, as_if_large):
    encounters = [
        make_encounter(f"E{n:03d}", "P1", "2025-01-01", code=f"note {n}")
        for n in range(200)
    ]
    encounters.append(make_encounter("E999", "P1", "2025-01-01", outcome="death"))
    actual = collect_rows(
        care_path_outlook(tables_of(src_encounters=encounters)["src_encounters"])
    )
    assert_matches_exact_solution(actual, encounters)


def test_comorbidity_counts_all_pairs_for_patients_with_many_codes(
    tables_of, as_if_large
):
    rng = random.Random(0)
    codes_per_patient = [150] * 3 + [100] * 3 + [4] * 40
    diagnoses = [
        sorted(f"D{code}" for code in rng.sample(range(160), code_count))
        for code_count in codes_per_patient
    ]
    encounters = [
        make_encounter(f"E{n}-{i}", f"P{n}", "2025-01-01", code=code)
        for n, codes in enumerate(diagnoses)
        for i, code in enumerate([*codes, codes[0]])
    ]
    pair_counts = Counter(
        pair for codes in diagnoses for pair in combinations(codes, 2)
    )
    actual = collect_rows(
        diagnosis_comorbidity(tables_of(src_encounters=encounters)["src_encounters"])
    )
    assert {row[:2]: row[4] for row in actual} == {
        pair: n for pair, n in pair_counts.items() if n >= 5
    }
