"""Provinces found by the names in labels. All places and figures are made up for the tests."""

from __future__ import annotations

import random

from statmart import jobs
from statmart.plans.province_names import similar_names
from tests.landing_builder import LandingBuilder


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("ab", k=rng.randint(1, 16))) for _ in range(60)]
    for name in [*names]:  # near copies, in words of few letters, so that pairs repeat
        at = rng.randrange(len(name))
        names.append(name[:at] + rng.choice(["", "c", "ab"]) + name[at + 1 :])
    names = [*dict.fromkeys(names), "", None]
    left, right = names[::2], names[1::2]
    table = lambda side: spark.createDataFrame([("XAAA", n) for n in side] + [("XBBB", "other land")], "COUNTRY string, name string")
    found = {(r.left_name, r.right_name): r.score for r in similar_names(table(left), table(right)).collect()}
    assert found.pop(("other land", "other land")) == 1.0
    expected = {(a, b): 1 - edits(a, b) / max(len(a), len(b)) for a in left for b in right if a and b and 5 * edits(a, b) <= max(len(a), len(b))}
    assert found == expected and len(found) > 20


def test_labels_find_their_province(spark, tmp_path):
    b = LandingBuilder()
    b.fetch(1, "XAAA", "sector", "economic_sector_province.csv", 0)
    b.fetch(2, "XAAA", "deaths", "death_causes_province.csv", 0)
    b.sector_file(1, [(p, "Industria", "2011T3", "20") for p in ("04 Ávila Norte", " 04 Ávila Norte ", "Norte, (AVILA)", "Total Nacional", "9 - Robledal", "--", None)])
    b.deaths_file(2, [("001  I.Una", "Total", p, "2011", "3") for p in ("04 Ávila Norte", "Nacional", "Robledol", "Nowhere", "Total Nacional")])
    b.territory_file("XAAA", [("1", "Uno", "4", "Avila Norte"), ("1", "Uno", "7", "Robledal"), ("1", "Uno", "6", "Robledal"), ("1", "Uno", "8", "()")])
    b.territory_file("XBBB", [("1", "Uno", "1", "Nowhere")])
    found = {r.label: tuple(r)[2:] for r in jobs.match_province_names(spark, b.write(str(tmp_path / "landing"))).collect()}
    assert found == {
        "04 Ávila Norte": (4, 3, 4, "Avila Norte", 1.0),
        "Norte, (AVILA)": (None, 1, 4, "Avila Norte", 1.0),
        "9 - Robledal": (9, 1, 6, "Robledal", 1.0),
        "Robledol": (None, 1, 6, "Robledal", 0.875),
        "--": (None, 1, None, None, None),
        "Nowhere": (None, 1, None, None, None),
        "Total Nacional": (None, 1, None, None, None),
    }
