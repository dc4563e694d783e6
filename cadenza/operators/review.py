"""Names and recordings that exact merging keeps apart though they are nearly the same, for a person to look at before a merge.

All pairs of names within one edit are found without comparing all names. Two forms differ in one character exactly when they
share a string with at most one character left out. Every form is indexed under the hashes of these strings, those that
meet are compared, and only distinct forms take part: how many of them can share a string depends on the alphabet, not
on the size of the catalog.

Recordings are alike if one has all words of the other's title and their performers agree. Whatever contains a set also
contains the rarest member of it, so recordings meet only where they share a rare word and a rare performer.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.catalog import Catalog
from cadenza.functions.names import name_key
from cadenza.session import cut_lineage, spread


def plain_words(name: Column) -> Column:
    """The form of a name: its words in lower case, without accents or punctuation, in binary order, by single spaces."""

    @F.arrow_udf("string")  # Spark has no function that decomposes accented letters
    def letters(names: pa.Array) -> pa.Array:
        bare = pc.replace_substring_regex(pc.utf8_normalize(names, "NFD"), r"\p{M}+", "")
        return pc.replace_substring_regex(pc.utf8_lower(bare), r"[^\p{L}\p{Nd}]+", " ")

    words = F.filter(F.split(letters(name), " "), lambda w: w != "")
    return F.array_join(F.array_sort(words), " ")


def surviving_names(df: DataFrame, id_col: str, name_col: str, kind: str) -> DataFrame:
    """``kind``, ``id`` and ``name`` of the rows that a merge of equal names keeps."""
    first = F.min(F.struct(F.col(id_col).alias("id"), F.col(name_col).alias("name"))).alias("_first")
    return df.where(F.col(name_col).isNotNull()).groupBy(name_key(name_col)).agg(first).select(F.lit(kind).alias("kind"), "_first.*")


def _shortened(form: Column) -> Column:
    """Hashes of a form and of all that remains of it without one of its characters."""
    cut = F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.xxhash64(F.concat(
        F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(form)), cut))


def one_edit_apart(forms: DataFrame) -> DataFrame:
    """Pairs ``form``, ``other_form`` of one ``kind`` that differ by one inserted, deleted or replaced character."""
    index = spread(forms.select("kind", "form", F.explode(_shortened(F.col("form"))).alias("_cut")), "kind", "_cut")
    other = index.withColumnRenamed("form", "other_form")
    return (
        index.join(other.hint("merge"), ["kind", "_cut"])  # its size is that of all strings, not of the forms
        .where((F.col("form") < F.col("other_form")) & (F.levenshtein("form", "other_form", 1) == 1))
        .select("kind", "form", "other_form").distinct()
    )


def name_merge_review(cat: Catalog) -> DataFrame:
    """Pairs of composers and of performers, among those that exact merging keeps, whose forms are equal
    (``distance`` 0) or one edit apart (1); the lower id comes first. Names without letters or digits have no pairs."""
    names = surviving_names(cat.composer, "composer_id", "composer_name", "composer").unionByName(
        surviving_names(cat.performer, "performer_id", "performer_name", "performer"))
    entries = cut_lineage(names.withColumn("form", plain_words(F.col("name"))).where("form <> ''"))
    other = entries.select("kind", F.col("id").alias("other_id"), F.col("name").alias("other_name"), F.col("form").alias("other_form"))
    equal = entries.join(other.withColumnRenamed("other_form", "form"), ["kind", "form"]).where("id < other_id").withColumn("distance", F.lit(0))
    near = one_edit_apart(entries.select("kind", "form").distinct())
    apart = entries.join(near, ["kind", "form"]).join(other, ["kind", "other_form"]).withColumn("distance", F.lit(1))
    swapped = F.col("id") > F.col("other_id")
    columns = [F.when(swapped, F.col(b)).otherwise(F.col(a)).alias(a) for a, b in
               (("id", "other_id"), ("other_id", "id"), ("name", "other_name"), ("other_name", "name"))]
    return equal.select("kind", "id", "other_id", "name", "other_name", "distance").unionByName(apart.select("kind", *columns, "distance"))


def with_rarest(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``, the member of the array ``column`` that the fewest distinct arrays hold, and ``telling_<name>s``, those of
    its members that are the rarest one of any array. Only by these can another array be found in it."""
    members = cut_lineage(spread(df.select(column), column).distinct().select(column, F.explode(column).alias(name)))
    counts = members.groupBy(name).agg(F.count(F.lit(1)).alias("_n"))
    rarest = cut_lineage(members.join(counts, name).groupBy(column).agg(F.min(F.struct("_n", name)).getField(name).alias(name)))
    telling = members.join(rarest.select(name).distinct(), name, "left_semi").groupBy(column).agg(F.collect_list(name).alias(f"telling_{name}s"))
    return df.join(rarest.join(telling, column), column)


def titles_and_performers(cat: Catalog) -> DataFrame:
    """``recording_id``, ``title``, its ``words`` and the ``performers`` of recordings that have all of them.

    Equal titles share a ``title_id``; performers of equal names count as the one of the lowest id.
    """
    songs = cat.song.where(F.col("title").isNotNull())
    equal = songs.groupBy(name_key("title").alias("_k")).agg(F.min("song_id").alias("title_id"))
    works = songs.select("song_id", "title", name_key("title").alias("_k")).join(equal, "_k").drop("_k")
    worded = works.withColumn("words", F.array_distinct(F.split(plain_words(F.col("title")), " "))).where("words[0] <> ''")
    names = cat.performer.select("performer_id", name_key("performer_name").alias("_k"))
    people = names.join(names.groupBy("_k").agg(F.min("performer_id").alias("_person")), "_k").drop("_k")
    credits = cat.recording_performer.join(people, "performer_id").groupBy("recording_id").agg(
        F.array_sort(F.collect_set("_person")).alias("performers"))
    return cat.recording.select("recording_id", "song_id").join(worded, "song_id").join(credits, "recording_id").drop("song_id")


def recording_match_review(cat: Catalog) -> DataFrame:
    """Pairs of recordings with unequal titles where one title has all words of the other, and all performers of one
    recording, whichever it is, perform on the other.

    ``recording_id`` is the one whose words are contained, or the lower id if both have the same words. Recordings that share
    title and performers are compared once and listed each.
    """
    recordings = cut_lineage(titles_and_performers(cat))
    kind = ["title_id", "words", "performers"]
    kinds = cut_lineage(with_rarest(with_rarest(recordings.select(kind).distinct(), "words", "word"), "performers", "performer"))
    inner = kinds.select(*kind, "word", "performer", "telling_performers")
    outer = kinds.select(*(F.col(c).alias(f"other_{c}") for c in (*kind, "performer", "telling_performers")), F.explode("telling_words").alias("word"))
    # Either the performers of the contained title are part of the others, or there are more of them.
    fewer = inner.drop("telling_performers").join(outer.withColumn("performer", F.explode("other_telling_performers")), ["word", "performer"]).where(
        F.size(F.array_except("performers", "other_performers")) == 0)
    more = inner.withColumn("other_performer", F.explode("telling_performers")).join(outer.drop("other_telling_performers"), ["word", "other_performer"]).where(
        (F.size("performers") > F.size("other_performers")) & (F.size(F.array_except("other_performers", "performers")) == 0))
    columns = [*kind, *(f"other_{c}" for c in kind)]
    alike = fewer.select(columns).unionByName(more.select(columns)).where(
        (F.col("title_id") != F.col("other_title_id")) & (F.size(F.array_except("words", "other_words")) == 0))
    others = recordings.select(F.col("recording_id").alias("other_id"), F.col("title").alias("other_title"), *(F.col(c).alias(f"other_{c}") for c in kind))
    return (
        alike.join(recordings, kind).join(others, [f"other_{c}" for c in kind])
        .where((F.size("words") < F.size("other_words")) | (F.col("recording_id") < F.col("other_id")))
        .select("recording_id", "other_id", "title", "other_title",
                F.size(F.array_intersect("performers", "other_performers")).cast("long").alias("shared_performers"),
                (F.size("words") / F.size("other_words")).alias("title_share"))
    )


# Reference SQL (DuckDB): all pairs of names, with the equality of names that the merges use.
_KEY = "lower(strip_accents(nfc_normalize(translate(name, 'ØøŁłĐđ', 'OoLlDd'))))"
NAME_MERGE_REVIEW_SQL = f"""
WITH e AS (SELECT 'composer' AS kind, composer_id AS id, composer_name AS name FROM composer
           UNION ALL SELECT 'performer', performer_id, performer_name FROM performer),
kept AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY kind, {_KEY} ORDER BY id) = 1),
f AS (SELECT *, array_to_string(list_sort(list_filter(string_split(
        regexp_replace(lower(strip_accents(name)), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g'), ' '), lambda w: w <> '')), ' ') AS form FROM kept),
p AS (SELECT a.kind, a.id, b.id AS other_id, a.name, b.name AS other_name, a.form AS f, b.form AS g
      FROM f a JOIN f b ON a.kind = b.kind AND a.id < b.id AND a.form <> '' AND b.form <> ''
                       AND abs(length(a.form) - length(b.form)) <= 1)
SELECT kind, id, other_id, name, other_name, CAST(f <> g AS INTEGER) AS distance FROM p
WHERE f = g OR len(list_filter(range(1, greatest(length(f), length(g)) + 1), lambda i:
  CASE WHEN length(f) = length(g) THEN f[:i - 1] || f[i + 1:] = g[:i - 1] || g[i + 1:]
       WHEN length(f) > length(g) THEN f[:i - 1] || f[i + 1:] = g ELSE g[:i - 1] || g[i + 1:] = f END)) > 0
"""

_TITLE_KEY, _PERFORMER_KEY = _KEY.replace("name", "title"), _KEY.replace("name", "performer_name")
RECORDING_MATCH_REVIEW_SQL = f"""
WITH p AS (SELECT performer_id, min(performer_id) OVER (PARTITION BY {_PERFORMER_KEY}) AS person FROM performer),
c AS (SELECT recording_id, list(DISTINCT person) AS people FROM recording_performer JOIN p USING (performer_id) GROUP BY ALL),
r AS (SELECT recording_id AS id, title, {_TITLE_KEY} AS k, people, list_distinct(list_filter(string_split(
        regexp_replace(lower(strip_accents(title)), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g'), ' '), lambda w: w <> '')) AS words
      FROM recording JOIN song USING (song_id) JOIN c USING (recording_id) WHERE title IS NOT NULL)
SELECT a.id AS recording_id, b.id AS other_id, a.title, b.title AS other_title,
       len(list_intersect(a.people, b.people)) AS shared_performers, len(a.words) / len(b.words) AS title_share
FROM r a JOIN r b ON a.k <> b.k AND len(a.words) > 0 AND list_has_any(a.people, b.people) AND list_has_all(b.words, a.words)
WHERE (list_has_all(b.people, a.people) OR list_has_all(a.people, b.people)) AND (len(a.words) < len(b.words) OR a.id < b.id)
"""
