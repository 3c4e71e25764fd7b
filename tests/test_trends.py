"""Year trends equal a least-squares fit of all nights with one column for each effect."""

import numpy as np
import pytest

from nightrange import jobs
from nightrange.operators.spatial import add_national_grid
from nightrange.operators.taxonomy import with_taxon_key
from nightrange.sources.tables import Tables, stage


def fitted(nights):
    """{year: index} by numpy, over the groups that are linked to the first year."""
    years, linked = sorted({n["year"] for n in nights}), {min(n["year"] for n in nights)}
    for _ in years:
        groups = {n["group"] for n in nights if n["year"] in linked}
        linked |= {n["year"] for n in nights if n["group"] in groups}
    used = [n for n in nights if n["year"] in linked]
    groups, effects = sorted({n["group"] for n in used}), sorted(linked)[1:]
    design = np.array([[n["group"] == g for g in groups] + [n["year"] == y for y in effects] for n in used], float)
    solution = np.linalg.lstsq(design, np.log([n["passes"] for n in used]), rcond=None)[0][len(groups):]
    index = {min(linked): 1.0} | dict(zip(effects, np.exp(solution)))
    return {y: (index.get(y), sum(n["year"] == y for n in nights)) for y in years}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_trends_equal_a_direct_fit(spark, folder, request):
    folder = request.getfixturevalue(folder)
    t = Tables(spark, folder)
    by_taxon = {}
    for r in stage(add_national_grid(with_taxon_key(t.nights, t.taxa)), "placed").collect():
        if not r["autogenerated"] and r["passes"] > 0 and None not in (r["easting"], r["northing"]):
            group = (r["easting"] // 100_000, r["northing"] // 100_000, r["date_start"].month, r["pass_definition_id"])
            by_taxon.setdefault(r["taxon_key"], []).append({"year": r["date_start"].year, "group": group, "passes": r["passes"]})
    expected = {(taxon, year): v for taxon, nights in by_taxon.items() for year, v in fitted(nights).items()}
    rows = {(r["taxon_key"], r["year"]): (r["activity_index"], r["nights"]) for r in jobs.estimate_year_trends(spark, folder).collect()}
    assert rows.keys() == expected.keys() and any(v[0] is None for v in expected.values())
    for key, (index, count) in expected.items():
        assert rows[key][1] == count and rows[key][0] == (index and pytest.approx(index, rel=1e-6))
