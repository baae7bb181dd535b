"""The named warehouse against loads into an empty folder store."""

from __future__ import annotations

from starloom.plans import loads, reports, warehouse
from starloom.sources.schemas import PARTITION_COLUMNS, TABLE_SCHEMAS
from starloom.sources.tables import read_table, table_path
from tests.helpers import same_rows

FACTS = "fct_user_place_interaction"


def test_named_tables_equal_a_folder_store(spark, small, tmp_path):
    found = {r.name: r for r in warehouse.rebuild_warehouse_job(spark, small).collect()}
    assert set(found) == {*TABLE_SCHEMAS, *reports.REPORT_FOLDERS}

    store = str(tmp_path)
    for name, schema in TABLE_SCHEMAS.items():
        writer = spark.createDataFrame([], schema).write
        (writer.partitionBy(*PARTITION_COLUMNS) if name == FACTS else writer).parquet(table_path(store, name))
    loads.load_places(spark, store, read_table(spark, small, "place_details"))
    loads.load_users(spark, store, read_table(spark, small, "user_details"))
    for name in TABLE_SCHEMAS:
        rows = read_table(spark, store, name).collect()
        named = spark.table(f"{warehouse.DATABASE}.{name}").select(*TABLE_SCHEMAS[name].fieldNames()).collect()
        assert rows and same_rows(named, rows), name
        assert found[name].rows == len(rows)
        assert found[name].keys == len({r[0] for r in rows} - {None})
    amounts = [r.salesAmount for r in read_table(spark, store, FACTS).collect() if r.salesAmount is not None]
    assert abs(found[FACTS].total - sum(amounts)) < 0.01 and found["users"].total is None

    # Loading the same feeds once more changes nothing.
    warehouse.load_places_by_name(spark, warehouse.DATABASE, read_table(spark, small, "place_details"))
    warehouse.load_users_by_name(spark, warehouse.DATABASE, read_table(spark, small, "user_details"))
    for name in TABLE_SCHEMAS:
        assert spark.table(f"{warehouse.DATABASE}.{name}").count() == found[name].rows
