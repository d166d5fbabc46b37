"""Contract tests for the folder, catalog and JDBC warehouse backends."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from starforge.schemas import Field, table
from starforge.sinks.folder import CatalogWarehouse, FolderWarehouse, UnfinishedWrite
from starforge.sinks.incremental import IncrementalTable
from starforge.sinks.jdbc import Database, JdbcWarehouse
from starforge.sinks.load import Violation, LoadRejected, load
from starforge.sinks.warehouse import ColumnMismatchError
from tests.support.compare import assert_rows, create_local_df
from tests.support.stops import get_parquet_mtimes, stopping

TEAMS = table("teams", Field("id", "bigint"), Field("name"))
CODES = table("codes", Field("code", max_length=2), Field("day", "date"))

# Dummy credentials for testing only.
ENVIRONMENT = {
    "POSTGRES_HOST": "db.example",
    "POSTGRES_DB": "matches",
    "POSTGRES_USER": "loader",
    "POSTGRES_PASSWORD": "not-a-secret",
}


@pytest.fixture
def database(spark):
    return JdbcWarehouse(spark, Database.embedded(spark, f"test_{uuid.uuid4().hex}"))


@pytest.fixture
def catalog(spark):
    return CatalogWarehouse(spark, f"test_{uuid.uuid4().hex}")


@pytest.fixture(params=["warehouse", "catalog", "database"])
def target(request):
    return request.getfixturevalue(request.param)


def teams(spark, *rows):
    return create_local_df(spark, TEAMS.ddl, rows)


def make_teams_and_codes(spark, team_row, code_row):
    return {
        "teams": teams(spark, team_row),
        "codes": create_local_df(spark, "day string, code string", [code_row]),
    }


def test_ensure_creates_only_missing_tables(spark, target):
    target.replace({"teams": create_local_df(spark, "other int", [(1,), (1,)])})
    assert target.ensure([TEAMS, CODES]) == ["codes"]
    assert target.ensure([TEAMS, CODES]) == []
    assert_rows(
        target.describe(["teams", "codes"]),
        [
            ("teams", "other", 1, "int", 2, 2),
            ("codes", "code", 1, "string", 0, 0),
            ("codes", "day", 2, "date", 0, 0),
        ],
    )


def test_replace_overwrites_schema_and_preserves_other_tables(spark, target):
    target.replace(make_teams_and_codes(spark, (1, "a"), ("x", "y")))
    assert target.replace(
        {"teams": create_local_df(spark, "size int", [(5,), (None,)])}
    ) == {"teams": 2}
    assert_rows(target.read("teams"), [(5,), (None,)])
    assert_rows(target.read("codes"), [("x", "y")])


def test_append_matches_columns_by_name_and_is_atomic(spark, target):
    target.ensure([TEAMS])
    target.append("teams", teams(spark, (1, None)))
    target.append("teams", create_local_df(spark, "name string, id bigint", [("b", 2)]))
    for ddl in (
        "id bigint",
        "id string, name string",
        "id bigint, name string, extra int",
    ):
        with pytest.raises(ColumnMismatchError):
            target.append("teams", create_local_df(spark, ddl, []))
    failing_col = when(col("id") == 99, raise_error("last row fails")).otherwise("n")
    with pytest.raises(Exception, match="last row fails"):
        target.append(
            "teams",
            spark.range(10, 100, numPartitions=20).withColumn("name", failing_col),
        )
    assert_rows(target.read("teams"), [(1, None), (2, "b")])


def test_rejected_load_reports_violations_and_leaves_tables_unchanged(spark, target):
    specs = [TEAMS, CODES]
    for team_row in [(7, "earlier"), (1, "a")]:
        assert load(
            target, make_teams_and_codes(spark, team_row, ("2024-02-29", "ok")), specs
        ) == {
            "teams": 1,
            "codes": 1,
        }
    invalid_tables = make_teams_and_codes(spark, (2, "b"), ("2023-02-30", "ok"))
    invalid_tables["teams"] = teams(spark, (2, "b"), (2, "b"), (None, "c"))
    with pytest.raises(LoadRejected) as exc_info:
        load(target, invalid_tables, specs)
    assert exc_info.value.faults == [
        Violation("codes", "day: bad_date", 1, "ok"),
        Violation("teams", "id: null_key", 1, None),
        Violation("teams", "id: repeated_key", 2, "2"),
    ]
    assert_rows(target.read("teams"), [(1, "a")])
    assert_rows(target.read("codes"), [("ok", "2024-02-29")])


@pytest.mark.parametrize("kind", ["warehouse", "catalog"])
def test_interrupted_replace_blocks_reads_until_rerun(spark, request, kind):
    target = request.getfixturevalue(kind)
    target.replace(make_teams_and_codes(spark, (1, "old"), ("x", "old")))
    new_tables = make_teams_and_codes(spark, (2, "new"), ("y", "new"))
    with stopping(FolderWarehouse, "_replace_one", skip=1):
        target.replace(new_tables)
    for name in new_tables:
        with pytest.raises(UnfinishedWrite):
            target.read(name)
    target.replace(new_tables)
    assert_rows(target.read("teams"), [(2, "new")])
    assert_rows(target.read("codes"), [("y", "new")])


def test_replace_rejects_self_overwrite_and_preserves_data(spark, warehouse):
    warehouse.replace({"teams": teams(spark, (1, "a"))})
    with pytest.raises(ValueError, match="come from a table that they replace"):
        warehouse.replace({"teams": warehouse.read("teams").filter("id > 0")})
    assert_rows(warehouse.read("teams"), [(1, "a")])


@pytest.mark.parametrize("name", ["", "..", "a/b", 'a"; DROP TABLE b', "_pending"])
def test_replace_rejects_unsafe_table_names(spark, target, name):
    with pytest.raises(ValueError):
        target.replace({name: spark.range(1)})


def test_jdbc_refresh_preserves_constraints_and_is_atomic(spark, database):
    database.execute(
        ['CREATE TABLE "codes" ("code" VARCHAR(1) PRIMARY KEY, "day" DATE NOT NULL)']
    )
    load(
        database,
        make_teams_and_codes(spark, (1, "old"), ("2024-01-01", "a")),
        [TEAMS, CODES],
    )
    with pytest.raises(Py4JJavaError, match="NULL value"):
        load(
            database,
            make_teams_and_codes(spark, (2, "new"), (None, "b")),
            [TEAMS, CODES],
        )
    with pytest.raises(LoadRejected, match="code: too_long"):
        load(
            database,
            make_teams_and_codes(spark, (2, "new"), ("2024-01-01", "b ")),
            [TEAMS, CODES],
        )
    assert_rows(database.read("teams"), [(1, "old")])
    for name in ("teams", "codes"):
        with pytest.raises(Py4JJavaError, match="duplicate key"):
            database.append(name, database.read(name))


def test_jdbc_preserves_long_strings_and_partitions_reads(spark):
    database = JdbcWarehouse(
        spark, Database.embedded(spark, "parts"), connections=3, batch_size=4
    )
    rows = [(-(2**63), "long " * 20_000), *((n**3, None) for n in range(20))]
    load(database, {"teams": teams(spark, *rows)}, [TEAMS])
    assert_rows(database.read("teams"), rows)
    assert_rows(
        database.read("teams").groupBy(spark_partition_id()).count(), enumerate([7] * 3)
    )


def test_jdbc_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_insert = JdbcWarehouse._insert
    copy_counts = iter([2, 1])

    def simulate_task_retry(self, name, df):
        original_insert(self, name, df.union(df) if next(copy_counts) == 2 else df)

    monkeypatch.setattr(JdbcWarehouse, "_insert", simulate_task_retry)
    assert database.replace({"teams": teams(spark, (1, "a"))}) == {"teams": 1}


def test_from_environment_builds_connection_config():
    db_config = Database.from_environment(ENVIRONMENT)
    assert db_config.url.startswith("jdbc:postgresql://db.example:5432/matches")
    assert db_config.credentials == {"user": "loader", "password": "not-a-secret"}
    assert "not-a-secret" not in repr(db_config)


@pytest.mark.parametrize("name", [*ENVIRONMENT, "POSTGRES_PORT"])
def test_from_environment_rejects_empty_values(name):
    with pytest.raises(ValueError, match=name):
        Database.from_environment({**ENVIRONMENT, name: ""})


@pytest.fixture
def split_table(spark, warehouse):
    partitioned_table = IncrementalTable(
        warehouse, "split", "n int, part string", "part"
    )
    partitioned_table.replace(
        create_local_df(spark, "n int, part string", [(1, "01"), (2, "b"), (3, "c")])
    )
    return partitioned_table


def test_rewrite_partitions_leaves_other_partitions_unchanged(split_table):
    mtimes_before = get_parquet_mtimes(f"{split_table.path}/part=c")
    split_table.rewrite_partitions(
        split_table.read().filter("n = 1").withColumn("n", lit(9))
    )
    assert_rows(split_table.read(), [(9, "01"), (2, "b"), (3, "c")])
    assert get_parquet_mtimes(f"{split_table.path}/part=c") == mtimes_before


def test_interrupted_rewrite_recovers_after_original_rows_are_deleted(
    spark, split_table
):
    with stopping(IncrementalTable, "_write"):
        split_table.rewrite(split_table.read().filter("n != 2").replace(1, 9))
    create_local_df(spark, "n int", []).write.parquet(
        f"{split_table.path}/part=01", "overwrite"
    )
    with pytest.raises(UnfinishedWrite):
        split_table.read()
    assert_rows(split_table.read_for_change(), [(9, "01"), (3, "c")])
