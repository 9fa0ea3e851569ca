"""Document fingerprints from content words that follow common words, in SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from thermoflow.session import read_table

#: Articles and forms of "to be" in English, German, French and Spanish: signatures start after them.
ANCHORS = ["a", "an", "the", "is", "was", "der", "die", "das", "ein", "eine", "ist", "le", "la", "les", "un", "une", "est", "el", "los", "una", "es"]
#: Other common words of these languages, which signatures pass over.
COMMON = ["and", "or", "of", "to", "in", "on", "at", "by", "for", "with", "from", "that", "this", "it", "as", "are", "be", "he",
          "und", "zu", "von", "den", "dem", "des", "mit", "sich", "auf", "für", "im", "nicht", "als", "auch",
          "de", "et", "du", "que", "qui", "dans", "pour", "pas", "sur", "par", "en", "au", "avec",
          "y", "del", "las", "se", "por", "con", "no", "para", "su", "al"]
#: One in so many distinct words, chosen by hash, is an anchor too, in any language.
_ONE_IN = 4


def signatures(text: Column, chain: int = 2, reach: int = 8) -> Column:
    """The text's distinct signatures as a sorted array of integers.

    Words are runs of letters and digits in lower case. A signature is an anchor with the next `chain`
    content words among the `reach` words after it. Besides the listed words, words are chosen as anchors by
    their hash, so signatures come from the whole text in languages without listed words as well. The start of
    the text is an anchor too, so every text with a word has a signature. A text without words has one for its characters, an empty or null text has none.
    """
    passed = [*ANCHORS, *COMMON]

    def of(found: Column) -> Column:
        after = lambda at: F.slice(F.filter(F.slice(found, at, F.lit(reach)), lambda w: ~w.isin(passed)), 1, chain)
        starts = F.transform(found, lambda w, i: F.when(w.isin(ANCHORS) | (F.pmod(F.hash(w), F.lit(_ONE_IN)) == 0), F.hash(w, after(i + 2))))
        return F.when(F.size(found) > 0, F.concat(F.array(F.hash(F.lit(""), after(F.lit(1)))), F.filter(starts, lambda s: s.isNotNull())))

    whole = F.coalesce(text, F.lit(""))
    found = F.filter(F.split(F.lower(whole), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    bare = F.when(whole == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(whole)))
    return F.sort_array(F.array_distinct(F.coalesce(F.element_at(F.transform(F.array(found), of), 1), bare)))


def as_text(signatures: Column) -> Column:
    """A fingerprint as text: eight hex digits for each signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("long") + F.lit(1 << 31)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / (F.size(a) + F.size(b) - both))


def with_next_text(docs: DataFrame) -> DataFrame:
    """`docs(doc_id, text)` with `next_text`: the text of the next lower doc_id, of the highest for the lowest.

    Documents are dealt by ranges of doc_id, whose limits come from quantiles, and each range also gets
    the document that follows it, so the texts are shuffled once and no task sees all of them.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = sorted(set(docs.stat.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    part = F.size(F.filter(F.lit(limits) if limits else F.array().cast("array<double>"), lambda x: x <= F.col("doc_id")))
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part.alias("part"))
    highest = [(r.part, r.high) for r in dealt.groupBy("part").agg(F.max("doc_id").alias("high")).orderBy("part").collect()]  # one row per range
    follows = {high: highest[(i + 1) % len(highest)][0] for i, (_, high) in enumerate(highest)}
    if not follows:
        return docs.withColumn("next_text", F.lit(None).cast("string"))
    target = F.create_map(*[F.lit(x) for pair in follows.items() for x in pair])
    extra = dealt.where(F.col("doc_id").isin(list(follows))).withColumn("part", target[F.col("doc_id")])
    rows = dealt.withColumn("extra", F.lit(0)).unionByName(extra.withColumn("extra", F.lit(1)))
    following = F.lead("text").over(Window.partitionBy("part").orderBy("extra", F.desc("doc_id")))
    return rows.withColumn("next_text", following).where("extra = 0").select("doc_id", "text", "next_text")


def fingerprint_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited version and of another document.

    The edited version has its last third replaced by the start of the next document.
    """
    pairs = with_next_text(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    third = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - third), F.substring("next_text", F.lit(1), third))
    texts = pairs.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"), "next_text")
    sets = texts.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *[signatures(F.col(c)).alias(n) for c, n in (("text", "own"), ("edited", "changed"), ("next_text", "other"))])
    return sets.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("other")).alias("near_next"))
