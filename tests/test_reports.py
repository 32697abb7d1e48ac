"""Reports over the logs against independent DuckDB SQL, on the small and the odd tables."""

import pytest
from broadsheet.plans import quality as Q
from conftest import duck, duck_rows, rows_of

DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
              "TIMESTAMP": "timestamp", "TIMESTAMP WITH TIME ZONE": "timestamp", "BOOLEAN": "boolean"}


def duck_types(con, sql):
    rel = con.sql(sql)
    return [(c, DUCK_TYPES.get(str(t), str(t))) for c, t in zip(rel.columns, rel.types)]


def test_late_event_quarantine(spark, odd_dir):
    got = rows_of(Q.late_event_quarantine(spark, odd_dir))
    assert got == duck_rows(duck(odd_dir), Q.LATE_EVENT_QUARANTINE_SQL)
    assert all(r[4] > 48 * 3600 for r in got)
