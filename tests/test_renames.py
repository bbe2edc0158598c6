"""Series that go on under a new name."""

from __future__ import annotations

import random

from agrilens.constants import MEASURES
from agrilens.operators.provenance import TRACED_SCHEMA
from agrilens.operators.renames import continuous_panel


def test_series_go_on_under_the_latest_name(spark):
    rng = random.Random(4)
    rows, cells, names = [], {}, {}
    for entity in range(30):
        for year in range(2010, 2016):
            for name in rng.sample([f"Old {entity}", f"New {entity}", f"New {entity} ", "Shared"], rng.randint(0, 3)):
                records = [(f"f{rng.randint(0, 9)}", rng.randrange(10**6)) for _ in MEASURES]
                values = [rng.choice([None, 0.0, float(rng.randint(1, 99))]) for _ in MEASURES]
                records = [r if v is not None else None for r, v in zip(records, values)]
                rows.append((year, entity, name, "soy", *values, *records))
                names.setdefault(entity, []).append((year, name.strip()))
                reported, found = cells.setdefault((entity, year), (set(), {}))
                reported.add(name)
                for m, v, r in zip(MEASURES, values, records):
                    if r is not None:
                        found[m] = min(found.get(m, (r, v)), (r, v))
    got = continuous_panel(spark.createDataFrame(rows, TRACED_SCHEMA)).collect()
    assert len(got) == len(cells)
    for r in got:
        reported, found = cells[r.entity_id, r.year]
        assert r.entity_name == max(names[r.entity_id])[1] and r.reported_names == sorted(reported)
        assert [r[m] for m in MEASURES] == [found[m][1] if m in found else None for m in MEASURES]
    assert continuous_panel(spark.createDataFrame([], TRACED_SCHEMA)).count() == 0
