"""Artist credits, normalized markets, exact sums of odd values, and resets, on rows made up here."""

import math

from chartwright.functions import exact as X
from chartwright.sources import tables as T


def test_exact_sum_takes_any_double(spark):
    def total(*values):
        return spark.createDataFrame([(x,) for x in values], "x double").agg(X.exact_sum("x")).first()[0]

    assert total(1e30, 1.0) == 1e30
    assert total(1e-12, None) == 1e-12
    assert math.isclose(total(*[9e27] * 5), 4.5e28)
    assert total(0.1, 0.2) == 0.3
    assert math.isnan(total(float("nan"), 1.0))


def test_drop_empties_a_table_that_an_earlier_session_made(spark):
    prefix = "cw_test_forgotten"
    T.setup(spark, prefix)
    table = T.table_name(prefix, "bronze", "tracks")
    spark.range(3).selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in spark.table(table).schema]).write.insertInto(table)
    location = T._default_location(spark, table)
    # A later session without a metastore finds the folder and registers it with an explicit location.
    ddl = T._ddl_columns(spark.table(table).schema)
    other = T.table_name(prefix, "bronze", "found_again")
    spark.sql(f"CREATE TABLE {other} ({ddl}) USING parquet LOCATION '{location}'")
    assert spark.table(other).count() == 3
    T.drop_table(spark, other)
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 0
    T.drop_layers(spark, prefix)
    assert not spark.catalog.databaseExists(T.database(prefix, "bronze"))


def test_storage_id_lies_with_the_table(spark):
    prefix = "cw_test_identity"
    T.setup(spark, prefix)
    table = T.table_name(prefix, "bronze", "tracks")
    made = T.storage_id(spark, table)
    assert made == T.storage_id(spark, table)
    T.drop_tables(spark, prefix)
    T.create_tables(spark, prefix)
    assert T.storage_id(spark, table) != made
    T.drop_layers(spark, prefix)
