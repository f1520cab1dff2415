"""Regression, linkage, intervals, comparisons and the public release against plain re-computations.

All rows and names are made up for the tests.
"""

from __future__ import annotations

import re
import math
import random
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from matrika.plans import comparisons, hazards, linkage, precision, release, reports
from tests.conftest import as_bag
from tests.test_stores_and_reviews import day, manifest, survey


def log_likelihood(women, levels, effects):
    """Efron's partial likelihood, woman by woman."""
    risk = [math.exp(sum(e for (f, c), e in zip(levels, effects) if w[f] == c)) for w in women]
    total = 0.0
    for age in {w["exit"] for w in women if w["event"]}:
        dying = [r for w, r in zip(women, risk) if w["event"] and w["exit"] == age]
        at_risk = sum(r for w, r in zip(women, risk) if w["exit"] >= age)
        total += sum(map(math.log, dying))
        total -= sum(math.log(at_risk - i / len(dying) * sum(dying)) for i in range(len(dying)))
    return total


def test_hazard_ratios_maximise_the_likelihood(spark):
    pick = random.Random(3)
    women = []
    for i in range(600):
        w = {"state_code": pick.choice((8, 10)), "rural": pick.choice((1, 1, 2)), "occupation_status": 0, "highest_qualification": pick.choice((0, 0, 1))}
        born = round(15 + pick.expovariate(0.2 * math.exp(-0.7 * w["highest_qualification"])), 0)
        seen = pick.choice((20.0, 30.0, 40.0))
        women.append(w | {"event": born <= seen, "exit": min(born, seen)})
    rows = [
        {**{f: w[f] for f in hazards.FACTORS}, "ever_conceived": 1 if w["event"] else 2, "age": w["exit"], "age_at_first_conception": w["exit"] if w["event"] else 0.0}
        for w in women
    ]
    never = [{**rows[0], "occupation_status": 5, "ever_conceived": 2}, {**rows[0], "rural": None}, {**rows[0], "ever_conceived": None}]
    got = {(r.factor, r.code): r for r in hazards.first_conception_hazards(survey(spark, rows + never)).collect()}
    assert ("occupation_status", 5) not in got and got["occupation_status", 0].women == 600
    assert got["rural", 1].hazard_ratio == 1 and got["rural", 1].low is None
    levels = [k for k, r in got.items() if r.low is not None]
    assert len(levels) == 3
    effects = np.array([math.log(got[k].hazard_ratio) for k in levels])
    step = 1e-3 * np.eye(3)
    at = lambda *moves: log_likelihood(women, levels, effects + sum(moves))
    slope = [(at(d) - at(-d)) / 2e-3 for d in step]
    assert np.abs(slope).max() < 1e-3
    curve = [[(at(a, b) - at(a, -b) - at(-a, b) + at(-a, -b)) / 4e-6 for a in step] for b in step]
    errors = np.sqrt(np.diag(np.linalg.inv(-np.array(curve))))
    assert [math.log(got[k].high / got[k].low) / 3.92 for k in levels] == pytest.approx(errors, rel=1e-3)
    school = got["highest_qualification", 1]
    assert school.low < math.exp(-0.7) < school.high


def test_undetermined_hazards_are_null(spark):
    # Everyone in state 10 conceives first, and rural follows the state exactly.
    rows = [{"state_code": s, "rural": r, "occupation_status": 1, "highest_qualification": 1, "ever_conceived": 1, "age": 40.0, "age_at_first_conception": a} for s, r, a in [(8, 1, 20.0), (8, 1, 25.0), (8, 1, 30.0), (10, 2, 16.0), (10, 2, 17.0)]]
    got = {(r.factor, r.code): r.hazard_ratio for r in hazards.first_conception_hazards(survey(spark, rows)).collect()}
    assert got["state_code", 8] == 1 and got["state_code", 10] is None and got["rural", 2] is None
    assert hazards.first_conception_hazards(survey(spark, [])).count() == 0


def test_tie_sums_of_many_events_equal_added_terms():
    for events, risk, dying in ((5000, 9000.0, 5000.0), (5000, 5000.0, 5000.0), (20_000, 9e5, 1.7e4)):
        assert hazards.tie_sums(events, risk, dying, 0) == pytest.approx(hazards.tie_sums(events, risk, dying), rel=1e-7)


def test_women_entered_twice_are_found(spark):
    pick, rows = random.Random(1), []
    identity, answers = ("name", "family", "born", "village"), ("a", "b", "c", "d", "e", "f")
    for i in range(1, 3001):
        row = [f"name{int(40 * pick.random() ** 2)}", f"family{int(60 * pick.random() ** 2)}", f"19{pick.randrange(70, 99)}-{pick.randrange(1, 13)}-{pick.randrange(1, 29)}", f"village{pick.randrange(8)}"]
        row += [pick.randrange(6) for _ in answers]
        rows.append((i, i % 2, *row))
        if i % 10 == 0:
            place = pick.randrange(4)
            row[place] = pick.choice((None, "another", row[place][:-1] + "x"))
            for answer in pick.sample(range(4, 10), 2):
                row[answer] = pick.choice((None, 7))
            rows.append((-i, i % 2, *row))
    schema = "id long, state int, " + ", ".join(f"{c} string" for c in identity) + ", " + ", ".join(f"{c} int" for c in answers)
    entries = spark.createDataFrame(rows, schema).repartition(4)
    got = linkage.duplicate_entries(entries, "id", "state", identity, answers).collect()
    assert len(got) == len({(r.id, r.other_id) for r in got}) and all(0.5 <= r.match_probability <= 1 for r in got)
    right = sum(r.id == -r.other_id for r in got)
    assert right >= 0.95 * len(got) and right >= 0.9 * 300
    # Groups that share all values are divided, not compared as a whole.
    hot = spark.createDataFrame([(i, 1, "n", "f", "b", "v", *[pick.randrange(6) for _ in answers]) for i in range(1, 2001)], schema)
    assert linkage.candidate_pairs(hot, "id", "state", identity, answers).count() < 2000 * 2000 / 2 / 8
    assert linkage.duplicate_entries(entries.where("false"), "id", "state", identity, answers).count() == 0


def test_entries_are_grouped_by_their_keys_alone(spark):
    # An entry has several groups; copying all its columns into each would move it as often.
    entries = spark.createDataFrame([(1, 8, "a", "b", 1), (2, 8, "a", "c", 1)], "id long, state int, given string, family string, age int")
    pairs = linkage.candidate_pairs(entries, "id", "state", ["given", "family"], ["age"])
    assert [(r.a.id, r.b.id) for r in pairs.collect()] == [(2, 1)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Generate explode\(.*\), \[id#\d+L\], false, \[_group#", plan)


def mixed_survey(seed, count=400):
    pick = random.Random(seed)
    states = {8: "Rajasthan", 10: "Bihar", 18: "Assam"}
    for i in range(count):
        code = pick.choice(list(states))
        row = {"record_id": i // 2 if i % 9 == 0 else i, "file_id": code * 10 + pick.randrange(1 if code == 18 else 4), "state_code": code, "state": states[code]}
        row |= {"district_code": code * 100 + pick.randrange(1, 4), "rural": pick.choice((1, 2, None)), "ever_conceived": pick.choice((1, 2, 3, None))}
        row |= {"age": pick.choice((None, 20.0, 31.0)), "age_at_first_conception": pick.choice((None, 0.0, 18.0, 21.5, 25.0)), "illness_type": pick.choice((0, 0, 4, 99))}
        row |= {"occupation_status": pick.choice((1, 2, None)), "highest_qualification": pick.choice((0, 1)), "fp_method_used": pick.choice((None, 1, 14))}
        yield row | {"willing_to_get_pregnant": pick.choice((1, 2))}


def test_intervals_equal_reports_without_each_file(spark):
    rows = list(mixed_survey(1, 300))

    def values(part):
        return {(r.analysis, r.state, r.code): r.mean_age if r.share is None else r.share for r in reports.state_report(survey(spark, part)).collect()}

    full = {k: v for k, v in values(rows).items() if v is not None}
    left_out = {f: values([r for r in rows if r["file_id"] != f]) for f in {r["file_id"] for r in rows}}
    got = {(r.analysis, r.state, r.code): r for r in precision.state_report_precision(survey(spark, rows)).collect()}
    assert got.keys() == full.keys()
    for key, value in full.items():
        row, state = got[key], next(r["state_code"] for r in rows if r["state"] == key[1])
        own = [left_out[f].get(key, 0.0) for f in left_out if f // 10 == state]
        assert row.value == pytest.approx(value)
        if state == 18:
            assert (row.files, row.standard_error, row.low) == (1, None, None)
        elif row.files == len(own):
            error = math.sqrt((len(own) - 1) / len(own) * sum((v - value) ** 2 for v in own))
            assert row.standard_error == pytest.approx(error, abs=1e-12) and row.high == pytest.approx(value + 1.96 * error)


def test_district_estimates_follow_their_formula(spark):
    rows = [r for r in mixed_survey(2) if not (r["district_code"] == 1001 and r["file_id"] % 10)]
    listed = [(s * 100 + d, s, f"made-up {d}") for s in (8, 10, 18) for d in (1, 2, 3, 4)] + [(501, 5, "elsewhere")]
    districts = spark.createDataFrame(listed, "district_code int, state_code int, district_name string")
    got = {(r.measure, r.district_code): r for r in precision.district_estimates(survey(spark, rows), districts).collect()}
    assert len(got) == 3 * 12
    for state in (8, 10, 18):
        values = {d: [r["age_at_first_conception"] for r in rows if r["district_code"] == d and r["age_at_first_conception"]] for d, s, _ in listed if s == state}
        held = {d: v for d, v in values.items() if v}
        n, k = sum(map(len, held.values())), len(held)
        mean = {d: sum(v) / len(v) for d, v in held.items()}
        v = sum((x - mean[d]) ** 2 for d in held for x in held[d]) / (n - k)
        b = sum(len(held[d]) * (mean[d] - sum(map(sum, held.values())) / n) ** 2 for d in held)
        t = max(0, (b - (k - 1) * v) / (n - sum(len(x) ** 2 for x in held.values()) / n))
        w = {d: 1 / (t + v / len(held[d])) for d in held}
        centre = sum(w[d] * mean[d] for d in held) / sum(w.values())
        for d in values:
            row = got["age_at_first_conception", d]
            assert row.n == len(values[d])
            assert row.estimate == pytest.approx(centre + t * w[d] * (mean[d] - centre) if d in held else centre)
    few = precision.district_estimates(survey(spark, [{"state_code": 8, "district_code": 801, "ever_conceived": 1}]), districts)
    assert {r.estimate for r in few.where("measure = 'conceived' and state = 'Rajasthan'").collect()} == {1.0}


def test_gap_parts_add_up(spark):
    rows = [r for r in mixed_survey(4) if not (r["state_code"] == 18 and r["occupation_status"] == 2)]
    got = comparisons.state_gap_parts(survey(spark, rows)).collect()
    assert len(got) == 9
    valid = [r for r in rows if r["age_at_first_conception"]]
    for r in got:
        sides = []
        for state in (r.state, r.other_state):
            own, cells = [x for x in valid if x["state"] == state], defaultdict(list)
            for x in own:
                cells[tuple(x[c] for c in comparisons.GAP_FACTORS[r.factor])].append(x["age_at_first_conception"])
            sides.append({c: (len(v) / len(own), sum(v) / len(v)) for c, v in cells.items()})
        a, b = sides
        composition = effect = 0.0
        for cell in a.keys() | b.keys():
            p, x = a.get(cell, (0, b.get(cell, (0, 0))[1]))
            q, y = b.get(cell, (0, x))
            composition += (q - p) * (x + y) / 2
            effect += (y - x) * (p + q) / 2
        assert (r.composition, r.effect) == (pytest.approx(composition), pytest.approx(effect))
        assert r.gap == pytest.approx(r.composition + r.effect)


def test_steady_periods_equal_the_best_of_all_cuts():
    pick = np.random.default_rng(2)
    for shares in ([[0.5, 0.3, 0.2]] * 9, [[0.8, 0.1, 0.1]] * 4 + [[0.2, 0.6, 0.2]] * 5, [[0.9, 0.1, 0]] * 3 + [[0.1, 0.9, 0]] * 3 + [[0.1, 0.1, 0.8]] * 3):
        counts = np.array([pick.multinomial(60, p) for p in shares])
        penalty = 1.5 * np.log(counts.sum())

        def score(cuts):
            ends = [*cuts[1:], len(counts)]
            return sum(comparisons._information(counts[a:b].sum(axis=0)) for a, b in zip(cuts, ends)) - penalty * (len(cuts) - 1)

        every = [[0, *cut] for size in range(9) for cut in combinations(range(1, 9), size)]
        assert score(comparisons.steady_periods(counts, penalty)) == pytest.approx(max(map(score, every)))
    # Long series: blocks are passed over and still hold the planted breaks.
    long = np.vstack([pick.multinomial(50, p, size=400) for p in ([0.6, 0.4], [0.3, 0.7], [0.6, 0.4])])
    found = comparisons.steady_periods(long, np.log(long.sum()))
    assert len(found) == 3 and np.abs(np.array(found) - [0, 400, 800]).max() <= 3


def test_answer_periods_of_a_state(spark):
    rows = [{"state": "Bihar", "file_id": f, "ever_conceived": None if f > 3 and i % 2 else 1} for f in (1, 2, 3, 4, 5) for i in range(40)]
    # File 5 arrived before file 4.
    files = manifest(spark, *[(f, 10, day(1, d), None) for f, d in ((1, 1), (2, 2), (3, 3), (4, 5), (5, 4))])
    got = comparisons.steady_answer_periods(survey(spark, rows), files).where("column_name = 'ever_conceived'").collect()
    assert {(r.period, r.code, r.first_file_id, r.last_file_id, r.n, r.share) for r in got} == {(1, 1, 1, 3, 120, 1.0), (2, None, 5, 4, 40, 0.5), (2, 1, 5, 4, 40, 0.5)}
    assert {r.starts_at for r in got} == {day(1, 1), day(1, 4)}


def test_no_woman_stands_out_in_the_release(spark):
    rows = list(mixed_survey(7, 500))
    out = tempfile.mkdtemp(prefix="release-")
    got = release.public_release(spark, survey(spark, rows), f"{out}/run", 5)
    left, expected = rows, []
    for level in range(6):
        def shown(r):
            band = None if r["age"] is None else "20-24" if r["age"] < 25 else "30-34"
            return (r["state"], band, *[None if i < level else r[c] for i, c in enumerate(release.WITHHELD)])

        women = defaultdict(set)
        for r in left:
            women[shown(r)].add(r["record_id"])
        rest = [r["ever_conceived"] for r in left]
        expected += [(*shown(r), level, e) for r, e in zip(left, rest) if len(women[shown(r)]) >= 5]
        left = [r for r in left if len(women[shown(r)]) < 5]
    assert left or expected
    assert as_bag(got.select(*release.SHOWN, "withheld", "ever_conceived").collect()) == Counter(expected)
    assert spark.read.parquet(f"{out}/run/by_state").count() == got.count()
