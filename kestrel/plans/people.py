"""People jobs over JSON Lines (one object per line): typed loading, catalog tables, listing.

A line is valid when it parses as one JSON object; invalid lines (truncated, empty) are kept
apart.  Fields are typed strictly (see ``kestrel.functions.people``).
"""

from __future__ import annotations

import dataclasses
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.people import typed_field, typed_people, with_validity
from kestrel.session import work_path
from kestrel.sources import catalog
from kestrel.sources.schema import schema_of
from kestrel.sources.tables import read_table

TABLE = "person_json"
VIEW = "people_view"


@dataclasses.dataclass
class Person:
    name: Optional[str]
    age: Optional[int]
    sex: Optional[int]


def load_people(spark: SparkSession, folder: str, output: str, view: str = VIEW) -> DataFrame:
    """Valid lines as (name STRING, age BIGINT), registered as the temporary view ``view``.

    One pass parses every line and writes one Parquet folder partitioned by ``status``: typed rows
    under ``status=valid`` and invalid lines, unchanged, under ``status=quarantine``.  The view
    reads the valid part back, so SQL text and the DataFrame API see the same stored rows.
    """
    checked = with_validity(read_table(spark, folder, TABLE), ["name", "age"])
    v = F.col("_v")
    rows = checked.select(
        F.when(F.col("_valid"), "valid").otherwise("quarantine").alias("status"),
        F.when(~F.col("_valid"), F.col("line")).alias("line"),
        F.when(F.col("_valid"), typed_field(v, "name", "string")).alias("name"),
        F.when(F.col("_valid"), typed_field(v, "age", "bigint")).alias("age"))
    rows.write.mode("errorifexists").partitionBy("status").parquet(output)
    stored = spark.read.parquet(output)
    stored.where(F.col("status") == "valid").select("name", "age").createOrReplaceTempView(view)
    return spark.table(view)


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """The invalid lines kept by ``load_people``."""
    return spark.read.parquet(output).where(F.col("status") == "quarantine").select("line")


def people_json_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_people(spark, folder, work_path(spark, "people"))


PEOPLE_SQL = """
SELECT CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
       CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(line, '$.age') AS BIGINT) END AS age
FROM person_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""


def people_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """People per ten-year age band, from SQL over the people view; ages outside 0 to 129 are 'unusable'."""
    people_json_load(spark, folder)
    return spark.sql(f"""
        SELECT CASE WHEN age BETWEEN 0 AND 129 THEN concat(age div 10 * 10, '-', age div 10 * 10 + 9)
                    ELSE 'unusable' END AS band, count(*) AS people
        FROM {VIEW} GROUP BY 1""")


PEOPLE_BY_AGE_BAND_SQL = f"""
WITH people AS ({PEOPLE_SQL})
SELECT CASE WHEN age BETWEEN 0 AND 129 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) ELSE 'unusable' END AS band,
       count(*) AS people
FROM people GROUP BY ALL
"""


def typed_records(spark: SparkSession, folder: str, record_type=Person) -> DataFrame:
    """Valid lines as records of a declared type (a dataclass): one column per field, typed."""
    schema = schema_of(record_type)
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return typed_people(read_table(spark, folder, TABLE), fields)


PERSON_RECORDS_SQL = """
SELECT CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
       CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(line, '$.age') AS INTEGER) END AS age,
       CASE WHEN json_type(line, '$.sex') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(line, '$.sex') AS INTEGER) END AS sex
FROM person_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""


def people_catalog_table(spark: SparkSession, folder: str, database: str | None = None,
                         location: str | None = None) -> DataFrame:
    """Creates ``database`` (if missing) and a managed Parquet table people(name STRING, age INT),
    inserts the valid people and returns the table read back by its qualified name.

    The session's current database is left as it was.
    """
    db = database or f"people_{work_path(spark, 'db').rsplit('-', 1)[-1]}"
    catalog.create_database(spark, db, location or work_path(spark, f"warehouse-{db}"))
    catalog.create_table(spark, db, "people", "name STRING, age INT", "parquet")
    rows = typed_people(read_table(spark, folder, TABLE), [("name", "string"), ("age", "int")])
    catalog.insert(rows, db, "people")
    return catalog.read_qualified(spark, db, "people")


PEOPLE_TABLE_SQL = """
SELECT CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
       CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(line, '$.age') AS INTEGER) END AS age
FROM person_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""


def catalog_list(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Loads the people into a managed table in a new database, registers the temporary view
    ``people_view`` and lists the objects the job created as (kind, database, name)."""
    db = database or f"people_{work_path(spark, 'db').rsplit('-', 1)[-1]}"
    people_catalog_table(spark, folder, db)
    typed_people(read_table(spark, folder, TABLE), [("name", "string"), ("age", "bigint")]) \
        .createOrReplaceTempView(VIEW)
    objects = catalog.list_objects(spark, db, views=(VIEW,))
    return spark.createDataFrame(objects, "kind string, database string, name string")


def people_text_table(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The parsed people in a managed text table people_text(name STRING, age INT): one line per
    person, fields separated by Ctrl-A, NULL as \\N.  Returns the table read back by its qualified
    name."""
    db = database or f"people_{work_path(spark, 'db').rsplit('-', 1)[-1]}"
    catalog.create_database(spark, db, work_path(spark, f"warehouse-{db}"))
    catalog.create_text_table(spark, db, "people_text", "name STRING, age INT")
    rows = typed_people(read_table(spark, folder, TABLE), [("name", "string"), ("age", "int")])
    catalog.insert(rows, db, "people_text")
    return catalog.read_qualified(spark, db, "people_text")
