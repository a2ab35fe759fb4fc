"""Parse the insight model's free-text replies into columns.

Each reply is parsed inside its own row with Spark's higher-order array
functions (split, transform, filter), so parsing is a narrow map over the
reply table: no explode, no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.sources.tables import tables

# Verdict keys of the anomaly prompt (weekly drop, promotional peak, linear
# growth, seasonality) and the value meaning "not detected".
ANOMALY_KEYS = ["queda_semanal", "pico_promocional", "crescimento_linear", "sazonalidade"]
NOT_DETECTED = "NÃO DETECTADA"
SUMMARY_CHARS = 200


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _lines(text: Column) -> Column:
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), strip)


def _last_value(key: str) -> Column:
    """Value of the last line with ``key`` in ``pairs``, else not detected."""
    values = F.transform(F.filter("pairs", lambda p: p["k"] == F.lit(key)), lambda p: p["v"])
    return F.coalesce(F.try_element_at(values, F.lit(-1)), F.lit(NOT_DETECTED))


def parse_anomaly_replies(spark: SparkSession, source) -> DataFrame:
    """The four verdicts of each anomaly reply and how many report a detection.

    A line ``Key: value`` gives key = trimmed, lower-cased, spaces as ``_``;
    the last line of a key wins; a missing key reads as not detected.
    """
    replies = tables(spark, source).model_replies.where(F.col("kind") == "anomaly")
    pairs = F.transform(
        F.filter(_lines(F.col("text")), lambda line: F.instr(line, ":") > 0),
        lambda line: F.struct(
            F.translate(F.lower(strip(F.substring_index(line, ":", 1))), " ", "_").alias("k"),
            strip(F.regexp_extract(line, r"(?s)^[^:]*:(.*)$", 1)).alias("v")))
    parsed = replies.select("reply_id", pairs.alias("pairs"))
    verdicts = [_last_value(key).alias(key) for key in ANOMALY_KEYS]
    found = F.size(F.filter("pairs", lambda p: p["k"].isin(ANOMALY_KEYS)
                            & ~F.upper(p["v"]).contains(F.lit(NOT_DETECTED))))
    return parsed.select("reply_id", *verdicts, found.cast("int").alias("anomalies_found"))


def clean_reply(text: Column) -> Column:
    """Trim, drop a leading ```json or ``` fence and a trailing ``` fence, trim again."""
    c = strip(text)
    c = F.regexp_replace(c, r"^```json", "")
    c = F.regexp_replace(c, r"^```", "")
    c = F.regexp_replace(c, r"```\z", "")
    return strip(c)


INSIGHT_SCHEMA = ("summary STRING, improvements ARRAY<STRING>, attention_points ARRAY<STRING>, "
                  "recommendations ARRAY<STRING>")


def parse_insight_replies(spark: SparkSession, source) -> DataFrame:
    """Summary, lists and bullets of each insight reply, tolerating fences and broken JSON.

    A reply parses when its cleaned text is one JSON object; otherwise the
    summary is the text itself, cut to 200 characters plus ``...``.
    """
    replies = tables(spark, source).model_replies.where(F.col("kind") == "insight")
    clean = clean_reply(F.col("text"))
    staged = replies.select("reply_id", "store_id", clean.alias("clean"))
    # Read as the only element of a list, so text behind the object makes it invalid.
    elements = F.from_json(F.concat(F.lit("["), "clean", F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    is_object = F.col("clean").startswith("{") & F.col("clean").endswith("}") & (F.size(elements) == 1) & elements[0].isNotNull()
    doc = F.from_json("clean", INSIGHT_SCHEMA)
    empty = F.array().cast("array<string>")
    short = F.when(F.char_length("clean") <= SUMMARY_CHARS, F.col("clean")).otherwise(
        F.concat(F.substring("clean", 1, SUMMARY_CHARS), F.lit("...")))
    unmarked = F.transform(_lines(F.col("clean")),
                           lambda line: F.regexp_replace(line, "^[-•0-9. ]+", ""))
    bullets = F.filter(unmarked, lambda line: line != "")

    def listed(name: str) -> Column:
        return F.when(F.col("parsed"), F.coalesce(F.col(f"doc.{name}"), empty)).otherwise(empty)

    with_doc = staged.select("reply_id", "store_id", "clean",
                             F.coalesce(is_object, F.lit(False)).alias("parsed"),
                             doc.alias("doc"))
    return with_doc.select(
        "reply_id", "store_id", "parsed",
        F.when(F.col("parsed"), F.col("doc.summary")).otherwise(short).alias("summary"),
        listed("improvements").alias("improvements"),
        listed("attention_points").alias("attention_points"),
        listed("recommendations").alias("recommendations"),
        bullets.alias("bullets"))
