"""Wrong answers found and replaced, against exhaustive searches. All rows are made up for the tests."""

from __future__ import annotations

import random
import tempfile
import time
from collections import Counter
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from matrika.plans import corrections
from matrika.plans.corrections import ANSWERS, REQUIRED
from tests.test_stores_and_reviews import survey

#: For each answer, values that stand for all that it can take.
VALUES = {
    "rural": (0, 1, 2),
    "age": (10.0, 15.0, 17.5, 30.0, 49.5, 50.0, 70.0),
    "ever_conceived": (0, 1, 2),
    "age_at_first_conception": (-1.0, 0.0, 12.0, 17.5, 30.0, 49.5, 55.0, 70.0),
    "illness_type": (0, 99),
    "occupation_status": (3, 17),
    "highest_qualification": (0, 10),
    "fp_method_used": (1, 14),
    "willing_to_get_pregnant": (0, 5),
}


def consistent(row):
    """The rules once more, on a plain row."""
    age, first, conceived = row["age"], row["age_at_first_conception"], row["ever_conceived"]
    limits = {"rural": (1, 2), "ever_conceived": (1, 2), "illness_type": (0, 9), "occupation_status": (0, 16)}
    limits |= {"highest_qualification": (0, 9), "fp_method_used": (1, 13), "willing_to_get_pregnant": (0, 4)}
    fine = all(row[c] is None or low <= row[c] <= high for c, (low, high) in limits.items())
    fine &= age is None or 15 <= age < 50
    if first is not None:
        fine &= first >= 0 and (age is None or first <= age)
        fine &= conceived != 1 or first > 0
        fine &= conceived != 2 or first == 0
    return fine


def exhaustive(row):
    for size in range(len(ANSWERS) + 1):
        found = [
            sorted(columns)
            for columns in combinations(ANSWERS, size)
            if any(consistent(row | dict(zip(columns, new))) for new in product(*[VALUES[c] for c in columns]))
        ]
        if found:
            return sorted(found)


def test_smallest_sets_equal_an_exhaustive_search(spark):
    coupled = ("age", "ever_conceived", "age_at_first_conception")
    rows = [dict.fromkeys(ANSWERS) | dict(zip(coupled, v)) for v in product(*[(None, *VALUES[c]) for c in coupled])]
    pick = random.Random(5)
    for row in rows[::3]:
        row |= {c: pick.choice((None, *VALUES[c])) for c in ANSWERS if c not in coupled and pick.random() < 0.4}
    rows = [row | {"record_id": i, "file_id": 1} for i, row in enumerate(rows)]
    got = {r.record_id: r.smallest_sets for r in corrections.answers_to_correct(survey(spark, [*rows, rows[1]])).collect()}
    expected = {i: exhaustive({c: row[c] for c in ANSWERS}) for i, row in enumerate(rows) if not consistent(row)}
    assert got == expected


def made_up_women(count, seed):
    pick = random.Random(seed)
    for i in range(count):
        row = {"record_id": i, "file_id": i % 3, "state_code": pick.choice((8, 10)), "district_code": 801}
        row |= {"rural": pick.choice((1, 2)), "highest_qualification": pick.choice((0, 1)), "occupation_status": 1}
        row |= {"illness_type": 0, "willing_to_get_pregnant": 1, "fp_method_used": pick.choice((None, 2))}
        row |= {"age": pick.choice((16.0, 20.0, 33.5, 49.0)), "ever_conceived": pick.choice((1, 2))}
        row["age_at_first_conception"] = min(row["age"], pick.choice((16.0, 19.0, 30.0))) if row["ever_conceived"] == 1 else 0.0
        for column in ANSWERS:
            if pick.random() < 0.14:
                row[column] = pick.choice((None, *VALUES[column]))
        yield row


@pytest.mark.parametrize("uses", [10, 1])
def test_each_row_has_a_suitable_donor_while_there_is_one(spark, uses):
    rows = list(made_up_women(700, uses))
    out = tempfile.mkdtemp(prefix="corrected-")
    got = corrections.corrected_survey(spark, survey(spark, rows), f"{out}/run", uses).collect()
    assert len(got) == len(rows)
    before = {r["record_id"]: r for r in rows}
    donors = {i: r for i, r in before.items() if consistent(r) and all(r[c] is not None for c in REQUIRED)}
    used = Counter(r.donor_record_id for r in got if r.donor_record_id is not None)
    assert max(used.values()) <= uses and used.keys() <= donors.keys()
    unfilled = 0
    for new in got:
        old = before[new.record_id]
        wrong = [] if consistent(old) else exhaustive({c: old[c] for c in ANSWERS})[0]
        fill = sorted({*wrong, *[c for c in REQUIRED if old[c] is None]})
        kept = {c: None if c in fill else old[c] for c in ANSWERS}

        def suits(donor):
            same = all(kept[c] in (None, donor[c]) for c in ("rural", "highest_qualification"))
            return donor["state_code"] == old["state_code"] and same and consistent(kept | {c: donor[c] for c in fill})

        if new.donor_record_id is not None:
            donor = donors[new.donor_record_id]
            assert suits(donor) and new.filled == fill
            assert {c: new[c] for c in ANSWERS} == kept | {c: donor[c] for c in fill}
        else:
            assert new.filled == [] and {c: new[c] for c in ANSWERS} == kept
            if fill:
                unfilled += 1
                assert not any(suits(d) and used[i] < uses for i, d in donors.items())
    # With one use for each donor, many rows must go without.
    assert (unfilled > 20) == (uses == 1)


def test_nothing_to_fill_and_no_donor(spark):
    out = tempfile.mkdtemp(prefix="corrected-")
    assert corrections.corrected_survey(spark, survey(spark, []), f"{out}/empty").count() == 0
    alone = [{"record_id": 1, "file_id": 1, "state_code": 8, "age": 99.0}]
    row = corrections.corrected_survey(spark, survey(spark, alone), f"{out}/alone").first()
    assert (row.age, row.filled, row.donor_record_id) == (None, [], None)


def test_a_state_with_many_kinds_of_rows_is_planned_quickly():
    kinds = list(product((1.0, 2.0), range(10), range(15, 50), (0.0, *range(15, 50, 2))))
    donors = pd.DataFrame(kinds, columns=["rural", "highest_qualification", "age", "age_at_first_conception"]).astype(float)
    donors = donors[donors["age_at_first_conception"] <= donors["age"]]
    donors["ever_conceived"] = np.where(donors["age_at_first_conception"] > 0, 1.0, 2.0)
    state = pd.concat([donors.assign(donor=True), donors.assign(donor=False, rural=np.nan)], ignore_index=True)
    state = state.assign(state_code=8, kind=range(len(state)), rows=3)
    began = time.process_time()
    plan = corrections._deal(state, 10)
    assert time.process_time() - began < 3
    assert plan["donor_kind"].notna().all() and set(plan["row_kind"]) == set(state.loc[~state["donor"], "kind"])
