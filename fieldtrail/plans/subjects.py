"""Records that may be the same person: similar identifying texts, and sites whose measurements stand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrail.session import materialize
from fieldtrail.sources.log import record_groups
from fieldtrail.sources.tables import Tables

SHORTEST = 6  # characters that a text needs to identify anyone
MOST_HOLDERS = 10  # records that may hold a text before it identifies nobody
BLOCKS = 32
VALUE = ["project_id", "field_name", "text"]


def fields_of_type(tables: Tables, *types: str) -> DataFrame:
    """``project_id, field_name`` of dictionary fields of these types, without the record id."""
    fields = tables.field_meta.filter(F.col("element_type").isin(*types) & (F.col("field_name") != F.lit("record_id")))
    return fields.select("project_id", "field_name").distinct()


def identifying_texts(tables: Tables) -> DataFrame:
    """Each text that identifies a record, with the few records that hold it: ``project_id, field_name, text, records``."""
    text = F.trim(F.regexp_replace(F.lower("value"), r"(?U)\s+", " "))
    held = (
        tables.record_data.select("project_id", "field_name", text.alias("text"), "record")
        .filter(F.length("text") >= SHORTEST)
        .join(fields_of_type(tables, "text"), ["project_id", "field_name"], "left_semi")
        .distinct()
    )
    # One record more than allowed is enough to tell, so a text that very many hold is cut before its shuffle.
    place = F.row_number().over(Window.partitionBy(*VALUE).orderBy("record"))
    few = held.withColumn("_place", place).filter(F.col("_place") <= MOST_HOLDERS + 1)
    return few.groupBy(*VALUE).agg(F.sort_array(F.collect_list("record")).alias("records")).filter(F.size("records") <= MOST_HOLDERS)


def text_keys(text: Column) -> Column:
    """Codes of a text with one of up to ``BLOCKS`` parts left out, and that part.

    Texts of one field that differ by one character agree outside the part that
    holds it. A text also stands in for one that is a character shorter: there
    ``longer`` is true, and its parts are those of the shorter length.
    """
    def without_part(size: Column, longer: bool) -> Column:
        parts = F.least(size, F.lit(BLOCKS))

        def entry(i: Column) -> Column:
            before = F.floor(i * size / parts).cast("int")
            after = size - F.floor((i + 1) * size / parts).cast("int")
            return F.struct(
                F.xxhash64("project_id", "field_name", size, i, F.substring(text, F.lit(1), before), F.right(text, after)).alias("key"),
                F.substring(text, before + 1, F.length(text) - before - after).alias("part"),
                F.lit(longer).alias("longer"))

        return F.transform(F.sequence(F.lit(0), parts - 1), entry)

    return F.concat(without_part(F.length(text), False), without_part(F.length(text) - 1, True))


def similar_texts(texts: DataFrame) -> DataFrame:
    """Pairs of different texts of one field, both with a letter, that differ by one character: the two lists of records.

    Texts meet by their ``id`` and the part left out, which differs by as much as
    they do; only pairs found so get their whole texts and records back.
    """
    keys = texts.filter(F.col("text").rlike(r"\p{L}")).select("id", F.inline(text_keys(F.col("text"))))
    # The shorter text comes as itself, and of two as long both do. Told by both sides at once, this leaves them equal, so that one shuffle serves both.
    ordered = F.when(F.col("a.longer") == F.col("b.longer"), ~F.col("a.longer") & (F.col("a.id") < F.col("b.id"))).otherwise(F.col("b.longer"))
    close = F.levenshtein(F.col("a.part"), F.col("b.part"), 1) == 1
    near = keys.alias("a").join(keys.alias("b"), "key").filter(ordered & close).select(F.col("a.id").alias("one"), F.col("b.id").alias("other"))
    one, other = (texts.select(F.col("id").alias(side), F.struct(*VALUE, "records").alias(f"{side}_text")) for side in ("one", "other"))
    same_field = (F.col("one_text.project_id") == F.col("other_text.project_id")) & (F.col("one_text.field_name") == F.col("other_text.field_name"))
    return (
        near.join(one, "one").join(other, "other")
        .filter(same_field & (F.levenshtein(F.col("one_text.text"), F.col("other_text.text"), 1) == 1))
        .select("one_text.project_id", "one_text.field_name", "one_text.records", F.col("other_text.records").alias("others"))
    )


def duplicate_subjects(tables: Tables) -> DataFrame:
    """Pairs of records of one project that share an identifying text, up to one character, with the fields that agree.

    Texts are compared in lower case with single spaces. Those of under
    ``SHORTEST`` characters or held by more than ``MOST_HOLDERS`` records count for
    nothing, and texts without a letter must be equal.
    """
    texts = materialize(identifying_texts(tables).withColumn("id", F.monotonically_increasing_id()))
    both = texts.select("project_id", "field_name", "records", F.col("records").alias("others")).unionByName(similar_texts(texts))
    pairs = both.select("project_id", "field_name", F.explode("records").alias("a"), "others").select("project_id", "field_name", "a", F.explode("others").alias("b"))
    return (
        pairs.filter(F.col("a") != F.col("b"))
        .select("project_id", F.least("a", "b").alias("record_1"), F.greatest("a", "b").alias("record_2"), "field_name")
        .groupBy("project_id", "record_1", "record_2")
        .agg(F.sort_array(F.collect_set("field_name")).alias("fields"))
        .select("project_id", "record_1", "record_2", F.size("fields").cast("long").alias("agreeing_fields"), "fields")
    )


def unusual_sites(tables: Tables) -> DataFrame:
    """How far each access group's numbers lie from those of its project's other groups, field by field.

    ``distance`` is the largest gap between the two cumulative shares (0 to 1) and
    ``score`` weighs it by the number of values, so that large and small groups can
    be ranked together. The gap is largest at or just before one of the group's own
    numbers, so only these are looked at. Equal numbers are added up first: what
    is sorted per field are its distinct numbers, not its values.
    """
    rows = (
        tables.record_data.withColumn("instance", F.coalesce("instance", F.lit(1)))
        .join(fields_of_type(tables, "text", "calc", "slider"), ["project_id", "field_name"], "left_semi")
        .select("project_id", "event_id", "record", "field_name", "value", "instance")
        .filter(F.trim("value").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"))
        .distinct()
    )
    names = tables.access_groups.select("project_id", "group_id", "group_name")
    groups = record_groups(tables).join(names.select("project_id", "group_id"), ["project_id", "group_id"], "left_semi")
    field, own = ["project_id", "field_name"], ["project_id", "field_name", "group_id"]
    counts = rows.join(groups, ["project_id", "record"]).groupBy(*own, F.trim("value").cast("double").alias("x")).agg(F.count(F.lit(1)).alias("n"))

    def up_to(keys: list[str], order: str | None = None) -> Column:
        window = Window.partitionBy(*keys)
        return F.sum("n").over(window.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow) if order else window)

    sums = counts.select(*own, "n", up_to(field, "x").alias("all_to"), up_to([*field, "x"]).alias("all_at"), up_to(own, "x").alias("own_to"),
                         up_to(field).alias("all_values"), up_to(own).alias("group_values"))
    sums = sums.withColumn("other_values", F.col("all_values") - F.col("group_values")).filter(F.col("other_values") > 0)

    def gap(own_part: Column, all_part: Column) -> Column:
        return F.abs(own_part / F.col("group_values") - (all_part - own_part) / F.col("other_values"))

    largest = F.greatest(gap(F.col("own_to"), F.col("all_to")), gap(F.col("own_to") - F.col("n"), F.col("all_to") - F.col("all_at")))
    found = sums.groupBy(*own, "group_values", "other_values").agg(F.max(largest).alias("distance"))
    weight = F.sqrt(F.col("group_values") * F.col("other_values") / (F.col("group_values") + F.col("other_values")))
    return found.join(names, ["project_id", "group_id"]).select(
        "project_id", "group_id", "group_name", "field_name", "group_values", "other_values", "distance", (F.col("distance") * weight).alias("score"))
