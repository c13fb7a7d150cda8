"""Jobs over landed lines never keep whole lines in memory, however large the files are."""

from __future__ import annotations

import pytest
from costlens.sources.schema import LANDING_SCHEMA
from costlens.streaming import retract, upsert
from tests.rows import billing, item, ts


def _retract(spark, lines, landing, root):
    retract.build_retractable_state(billing(spark, [item()]), root)
    return retract.retractable_daily_costs(spark, landing, root)


def _upsert(spark, lines, landing, root):
    return upsert.upsert_redelivered_files(spark, landing, f"{root}/billing", f"{root}/quarantine", f"{root}/progress")


@pytest.mark.parametrize("job", [ _retract, _upsert])
def test_landed_lines_are_not_cached(spark, tmp_path, monkeypatch, job):
    bodies = ['{"cost": 1.5, "usage_start_time": "2026-01-02T10:00:00Z"}', '{"cost": "made up"}', " "]
    lines = spark.createDataFrame([(i, "f", i, ts("2026-01-03T00:00:00Z"), b) for i, b in enumerate(bodies)], LANDING_SCHEMA)
    lines.write.parquet(str(tmp_path / "landing"))
    cached, frame = [], type(lines)
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    found = job(spark, lines, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert "2026-01-02" in {str(r.usage_date) for r in found.collect()}
    assert not [columns for columns in cached if "labels" in columns]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert [(r.line_id, r.body) for r in bad] == [(1, bodies[1])]
