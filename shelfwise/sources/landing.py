"""The landing folder: JSON feed pages, one document per file.

A landing listing is a DataFrame ``(file_path, modified_at, size_bytes, body)``
with one row per file; :func:`read_landing` builds it from a folder and the
``feed_files`` table has the same shape. Documents are parsed once into
Spark's VARIANT type, which keeps integers above 2^53 exact, accepts escaped
and raw non-ASCII text alike, and yields null for text that is not JSON.
Everything here is lazy and JVM-side; a file is the unit of parallelism
(a JSON document cannot be split), so landing pages should stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.timeutil import timestamp_literal
from shelfwise.functions.values import json_double, json_long
from shelfwise.schemas import DIMENSIONS_TYPE, WAREHOUSE_TYPE

# Reasons a landed file yields no product row.
CORRUPT = "corrupt"
NO_PRODUCTS = "no_products"
EMPTY = "empty"

#: Element fields with a column of their own from the start; every other field is kept by name.
DECLARED_FIELDS = (
    "id", "title", "category", "brand", "price", "stock", "discountPercentage", "rating", "weight", "minimumOrderQuantity",
)
UNDECLARED = "undeclared"

_END = "end of landed document"
_BYTE_ORDER_MARK = "\ufeff"


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Has the session list many paths in at most two tasks for each core.

    Spark's own setting gives each path a task, up to 10,000, and a task takes
    far longer to start than a path to list. The setting stays, since a
    stream lists its files again while it runs.
    """
    most = 2 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > most:
        spark.conf.set(LISTING_TASKS, most)


def list_landing(spark: SparkSession, landing_dir: str, glob: str = "*.json") -> DataFrame:
    """Paths, times and sizes of landed files without reading their content.

    The binary-file source skips the ``content`` column when it is not
    selected, so this is a metadata-only listing. ``file_path`` is the
    URL-encoded URI, the same form the raw table stores as ``source_file``.
    """
    list_in_few_tasks(spark)
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(landing_dir)
    )
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
    )


def read_landing(spark: SparkSession, paths: str | list[str], glob: str = "*.json") -> DataFrame:
    """One row per landed file with its whole text as ``body``."""
    list_in_few_tasks(spark)
    reader = spark.read.option("recursiveFileLookup", "true")
    if isinstance(paths, str):
        reader = reader.option("pathGlobFilter", glob)
    # text() sets its own wholetext option, so it is passed here, not via option().
    df = reader.text(paths, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("body"),
    )


def parse_documents(landing: DataFrame) -> DataFrame:
    """Adds ``doc`` (the parsed document), ``products`` (its array, if any) and ``reason``.

    ``reason`` is null for a usable file, else ``corrupt`` (not one valid JSON
    document), ``no_products`` (valid, but not an object with an array
    ``products``, e.g. a bare array or a message envelope) or ``empty``.
    ``elements`` counts the array's elements, null ones included.

    A byte-order mark before the document is skipped. Where an object names a
    key twice the last value counts; that is a session setting of Spark, which
    is switched on here. A document above VARIANT's size limit has no ``doc``,
    but its elements are read one by one, each up to that limit.
    """
    landing.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first complete document. As the first element
    # of an array that a known text ends, a body is one document exactly when
    # that text is the second element.
    whole = F.concat(F.lit("["), F.ltrim("body", F.lit(_BYTE_ORDER_MARK)), F.lit(f',"{_END}"]'))
    parsed = landing.withColumn("doc", F.try_parse_json(whole)).withColumn(
        "doc", F.when(F.try_variant_get("doc", "$[1]", "string") == _END, F.expr("try_variant_get(doc, '$[0]', 'variant')"))
    )
    texts = F.from_json(whole, "array<string>")
    large = F.when(F.col("doc").isNull(), F.when(F.get(texts, F.lit(1)) == _END, F.get(texts, F.lit(0))))
    parsed = parsed.withColumn("_large", large).withColumn(
        "products",
        F.when(F.col("_large").isNull(), F.expr("try_variant_get(doc, '$.products', 'array<variant>')"))
        .otherwise(F.from_json("_large", "products array<variant>")["products"]),
    ).withColumn("_large", F.col("_large").isNotNull())
    return parsed.withColumn("elements", F.size("products").cast("bigint")).withColumn(
        "elements", F.when(F.col("products").isNotNull(), F.col("elements"))
    ).withColumn(
        "reason",
        F.when(F.col("doc").isNull() & ~F.col("_large"), F.lit(CORRUPT))
        .when(F.col("products").isNull(), F.lit(NO_PRODUCTS))
        .when(F.col("elements") == 0, F.lit(EMPTY)),
    ).drop("_large")


def is_json_object() -> Column:
    """True when the top level of a document of :func:`parse_documents` is a JSON object."""
    # A cast to an empty struct succeeds only for objects and copies no values.
    return F.try_variant_get("doc", "$", "struct<>").isNotNull() | F.col("products").isNotNull()


def explode_elements(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per element of each usable file: ``source_file``, ``source_pos``, ``e``.

    Elements keep their array position; a null element stays as a row whose
    fields all read as null. Files without elements give no rows.
    """
    # An outer explode and a filter on the generated position: a filter on
    # the array itself (written here or inferred for an inner explode) would
    # be pushed below the projection and parse every body again.
    exploded = parsed.select(
        F.col("file_path").alias("source_file"),
        *keep,
        F.posexplode_outer("products").alias("source_pos", "e"),
    )
    return exploded.where(F.col("source_pos").isNotNull()).withColumn(
        "source_pos", F.col("source_pos").cast("bigint")
    )


def field_text(name: str, element: str = "e") -> Column:
    """A field of an element as text: strings unquoted, numbers as their JSON text."""
    return F.expr(f"try_variant_get({element}, '$.{name}', 'string')")


def typed_fields(elements: DataFrame) -> DataFrame:
    """The declared raw schema of an element: ``id`` renamed, numbers cast strictly.

    Integer fields take JSON integers or numeric strings and truncate
    fractions toward zero; doubles take numbers or numeric strings; anything
    else, and any missing field, is null. No row is dropped for a bad value.
    """
    cols = {
        "product_id": json_long(field_text("id")),
        "title": field_text("title"),
        "category": field_text("category"),
        "brand": field_text("brand"),
        "price": json_double(field_text("price")),
        "stock": json_long(field_text("stock")),
        "discountPercentage": json_double(field_text("discountPercentage")),
        "rating": json_double(field_text("rating")),
        "weight": json_long(field_text("weight")),
        "minimumOrderQuantity": json_long(field_text("minimumOrderQuantity")),
        "sku": field_text("sku"),
        "tags": F.expr("try_variant_get(e, '$.tags', 'array<string>')"),
        "dimensions": F.expr(
            f"try_variant_get(e, '$.dimensions', '{DIMENSIONS_TYPE.simpleString()}')"
        ),
        "warehouse": F.expr(
            f"try_variant_get(e, '$.warehouse', '{WAREHOUSE_TYPE.simpleString()}')"
        ),
    }
    return elements.withColumns(cols)


def undeclared_fields(element: str = "e") -> Column:
    """Every other field of an element as (field, value), the value as JSON text, so that a new field needs no new column."""
    entries = F.map_entries(F.try_variant_get(element, "$", "map<string,variant>"))
    others = F.filter(entries, lambda x: ~x["key"].isin(*DECLARED_FIELDS))
    return F.transform(others, lambda x: F.struct(x["key"].alias("field"), F.to_json(x["value"]).alias("value")))


def undeclared_values(raw: DataFrame) -> DataFrame:
    """(source_file, source_pos, product_id, field, value): the undeclared fields of raw rows, without JSON nulls.

    A raw table that no load has written such fields to has none.
    """
    if UNDECLARED not in raw.columns:
        raw = raw.withColumn(UNDECLARED, F.lit(None).cast("array<struct<field:string,value:string>>"))
    return raw.select("source_file", "source_pos", "product_id", F.inline(UNDECLARED)).where("value <> 'null'")


RAW_FIELD_ORDER = (
    "product_id",
    "title",
    "category",
    "brand",
    "price",
    "stock",
    "discountPercentage",
    "rating",
    "weight",
    "minimumOrderQuantity",
    "sku",
    "tags",
    "dimensions",
    "warehouse",
)


def raw_rows(landing: DataFrame, run_time=None, all_fields: bool = False) -> DataFrame:
    """Raw-table rows of a landing listing: typed fields plus lineage.

    ``ingestion_time`` is one value for the whole load, or without a
    ``run_time`` the time each file was modified; ``source_file`` is the file
    URI exactly as listed and ``source_pos`` the element's position. With
    ``all_fields`` the column ``undeclared`` holds every field that is not
    among the declared ones.
    """
    elements = explode_elements(parse_documents(landing), *(["modified_at"] if run_time is None else []))
    typed = typed_fields(elements)
    return typed.select(
        *RAW_FIELD_ORDER,
        (F.col("modified_at") if run_time is None else timestamp_literal(run_time)).alias("ingestion_time"),
        "source_file",
        "source_pos",
        *([undeclared_fields().alias(UNDECLARED)] if all_fields else []),
    )
