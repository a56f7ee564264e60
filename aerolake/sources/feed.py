"""Decoding of flight JSON lines: the regulator's files and the newer feed.

Each line is one JSON object, or a JSON array of objects, with CamelCase keys.  The
decoding runs entirely in Spark's JSON/variant functions: every line is parsed once
into a variant, classified, and its objects exploded with their 0-based position.

Line kinds:

* ``blank``      -- empty or white space only; gives nothing.
* ``object``     -- one JSON object; one record, item 0 (``{}`` is a record of NULLs).
* ``array``      -- an array whose elements are all objects; one record per element
                    (``[]`` gives nothing).
* ``not_json``   -- not parseable, e.g. a line cut off; quarantined.
* ``not_object`` -- valid JSON of another shape (null, number, string, array holding
                    a non-object); quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON key of a flight file and the landed column it is stored under.
FLIGHT_KEYS = (
    ("ICAOEmpresaAérea", "icao_empresa_aerea"),
    ("NúmeroVoo", "numero_voo"),
    ("CódigoAutorização", "codigo_autorizacao"),
    ("CódigoTipoLinha", "codigo_tipo_linha"),
    ("ICAOAeródromoOrigem", "icao_aerodromo_origem"),
    ("ICAOAeródromoDestino", "icao_aerodromo_destino"),
    ("PartidaPrevista", "partida_prevista"),
    ("PartidaReal", "partida_real"),
    ("ChegadaPrevista", "chegada_prevista"),
    ("ChegadaReal", "chegada_real"),
    ("SituaçãoVoo", "situacao_voo"),
    ("CódigoJustificativa", "codigo_justificativa"),
)
FLIGHT_COLUMNS = tuple(column for _, column in FLIGHT_KEYS)
LANDED_COLUMNS = FLIGHT_COLUMNS + ("source_file",)

KIND_BLANK = "blank"
KIND_OBJECT = "object"
KIND_ARRAY = "array"
KIND_NOT_JSON = "not_json"
KIND_NOT_OBJECT = "not_object"
READABLE_KINDS = (KIND_BLANK, KIND_OBJECT, KIND_ARRAY)


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def single_json(text: Column) -> Column:
    """The text as a variant, NULL unless it is one JSON value with nothing after it.

    The parser stops after a complete value; inside an array it has to go on to the end.
    """
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    # A one-element array binds the value, so that the text is parsed once.
    alone = F.filter(F.array(values), lambda found: F.size(found) == 1)
    return F.get(F.get(alone, F.lit(0)), F.lit(0))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``kind`` and ``objects`` (array of variant objects, NULL when unreadable)."""
    first = F.regexp_extract(F.col(line_col), r"^\s*(\S)", 1)
    last = F.regexp_extract(F.reverse(F.col(line_col)), r"^\s*(\S)", 1)
    parsed = lines.withColumns({"_v": single_json(F.col(line_col)), "_first": first, "_last": last})
    elems = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    # The parser stops after the first complete value, so text after it (a line
    # such as '{"a": 1} junk') is caught by requiring the value to end the line.
    closed = ((F.col("_first") == "{") & (F.col("_last") == "}")) | (
        (F.col("_first") == "[") & (F.col("_last") == "]")
    )
    kind = (
        F.when(F.col("_first") == "", F.lit(KIND_BLANK))
        .when(F.col("_v").isNull(), F.lit(KIND_NOT_JSON))
        .when(F.col("_first").isin("{", "[") & ~closed, F.lit(KIND_NOT_JSON))
        .when(F.col("_first") == "{", F.lit(KIND_OBJECT))
        .when((F.col("_first") == "[") & F.forall(elems, _is_object), F.lit(KIND_ARRAY))
        .otherwise(F.lit(KIND_NOT_OBJECT))
    )
    parsed = parsed.withColumn("kind", kind)
    objects = (
        F.when(F.col("kind") == KIND_OBJECT, F.array(F.col("_v")))
        .when(F.col("kind") == KIND_ARRAY, elems)
    )
    return parsed.withColumn("objects", objects).drop("_v", "_first", "_last")


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Lines that are no flight records: ``source_file``, ``line_no``, ``line`` and the ``reason``."""
    # Filtered as an exploded value, or the filter would parse every line several times more.
    kinds = classify_lines(lines).select("source_file", "line_no", "line", F.explode_outer(F.array("kind")).alias("reason"))
    return kinds.where(F.col("reason").isin(KIND_NOT_JSON, KIND_NOT_OBJECT))


def flight_field(obj: Column, key: str) -> Column:
    """A flight key of a variant object as text: numbers as their decimal text."""
    return F.try_variant_get(obj, f"$['{key}']", "string")


def explode_objects(classified: DataFrame, keep: list[str]) -> DataFrame:
    """One row per object of each readable line: ``keep`` columns, ``item``, ``obj``."""
    # posexplode would parse every line several times more, to drop those without objects first.
    return classified.select(*keep, F.posexplode_outer("objects").alias("item", "obj")).where("item is not null")


def objects_to_flights(objs: DataFrame, keep: list[str]) -> DataFrame:
    """Project the twelve flight fields out of the ``obj`` variant column."""
    return objs.select(
        *keep, *[flight_field(F.col("obj"), key).alias(column) for key, column in FLIGHT_KEYS]
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every feed line as flight records with ``source_file``, ``line_no`` and ``item``.

    Repeated feed rows give repeated records; unreadable lines give none.
    """
    objs = explode_objects(classify_lines(feed), ["source_file", "line_no"])
    return objects_to_flights(objs, ["source_file", "line_no", "item"]).withColumn(
        "item", F.col("item").cast("int")
    )


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Feed lines that cannot be read as flight records, once per (file, line number)."""
    return unreadable_lines(feed).groupBy("source_file", "line_no").agg(
        F.min("line").alias("line"), F.min("reason").alias("reason")
    )


def feed_object_keys(feed: DataFrame) -> DataFrame:
    """Distinct keys of the JSON objects of readable feed lines: ``raw_name``."""
    objs = explode_objects(classify_lines(feed), [])
    return objs.select(F.explode(F.json_object_keys(F.to_json("obj"))).alias("raw_name")).distinct()
