"""Spelling variants: words one letter apart, found by walking a trie that is a table.

All words share two tries, one of the words and one of the words reversed. A trie is a
table of nodes, each with its outgoing letters. A search state is (word, position, node,
edits): the word matches the node's path up to the position, with that many edits. Each
level joins all states with the node table and takes one step down.

An edit in the second half of a word is found in the first trie, one in the first half in
the second. So no word branches near the top of a trie, where nodes have many letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from thermoflow.session import read_table

from .common import stored

RUNS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words up to this length are searched in the tries, which need a level per letter.
LONGEST = 41
# Every so many-th (document, word) pair by checksum loses a letter.
TYPO_EVERY = 97


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in `text`, in order, A-Z lower-cased; none for null."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(RUNS), F.lit(0)),
                      F.array().cast("array<string>"))


def with_typos(word: Column, key: Column) -> Column:
    """`word` with one letter left out if the checksum of `key:word` is a multiple of 97."""
    check = F.crc32(F.concat(key.cast("string"), F.lit(":"), word).cast("binary"))
    at = (check % F.char_length(word)).cast("int")
    return F.when(check % TYPO_EVERY == 0, F.concat(F.substr(word, F.lit(1), at), F.substr(word, at + 2))).otherwise(word)


def _node(path: Column, back: Column) -> Column:
    return F.xxhash64(back, path)


def _letter(word: str, position: str) -> Column:
    return F.substr(F.col(word), F.col(position) + 1, F.lit(1))


def _tries(words: DataFrame) -> DataFrame:
    """Both tries as (depth, node, children); a child has its letter, node, next letters and the word that ends there."""
    steps = words.select("*", F.explode(F.sequence(F.lit(1), F.char_length("t"))).alias("to"))
    path = F.substr(F.col("t"), F.lit(1), F.col("to"))
    ends = F.when(F.col("to") == F.char_length("t"), F.struct(F.col("t").alias("word"), "n"))
    paths = (steps.groupBy("back", path.alias("path"), F.col("to").alias("depth"))
                  .agg(F.max(ends).alias("ends"), F.array_join(F.collect_set(_letter("t", "to")), "").alias("next")))
    child = F.struct(F.substr(F.col("path"), F.col("depth")).alias("letter"), _node(F.col("path"), F.col("back")).alias("node"), "next", "ends")
    parent = F.substr(F.col("path"), F.lit(1), F.col("depth") - 1)
    return paths.groupBy((F.col("depth") - 1).alias("depth"), _node(parent, F.col("back")).alias("node")).agg(F.collect_list(child).alias("children"))


def _step(states: DataFrame, nodes: DataFrame, level: int) -> DataFrame:
    """All states one level further down: (back, t, n, position, node, ends).

    A state without edits, which stands at its own path, takes every way to make one:
    another letter in place of the next one, or a letter put in before it. Taking a letter out
    is the same link seen from the other word, as is replacing by a smaller letter. A letter
    put in next to an equal one gives the same word at either place; only the later counts.
    States that cannot take the step after this one are dropped.
    """
    letter, c = _letter("t", "position"), F.col("c.letter")
    half = F.char_length("t") - F.floor(F.char_length("t") / 2)
    replaced = F.when(c > letter, 1)
    inserted = F.when(F.when(F.col("back"), (F.lit(level) > half) & (_letter_before() != c)).otherwise(letter != c), 0)
    moves = F.when(F.col("edits") == 0, F.array_compact(F.array(replaced, inserted))).otherwise(F.when(c == letter, F.array(F.lit(1))))
    moved = (states.join(nodes, "node").select("back", "t", "n", "position", "edits", F.explode("children").alias("c"))
                   .select("back", "t", "n", "position", "c", F.explode(moves).alias("by"))
                   .select("back", "t", "n", (F.col("position") + F.col("by")).cast("int").alias("position"),
                           F.col("c.node").alias("node"), "c.next", "c.ends"))
    done = F.col("position") == F.char_length("t")
    return (moved.where(F.when(done, F.col("ends").isNotNull()).otherwise(F.contains("next", _letter("t", "position"))))
                 .select("back", "t", "n", "position", "node", F.when(done, F.col("ends")).alias("ends")))


def _long_links(words: DataFrame) -> DataFrame:
    """Links between words of which one is longer than the tries go, as (word, n, near, near_n).

    One edit leaves one half of the shorter word as it is, at the same end of the longer one.
    So words meet on halves and are then compared in full.
    """
    def halves(length: Column) -> Column:
        half = F.floor(length / 2).cast("int")
        return F.explode(F.array(*[F.struct(length.alias("length"), F.lit(end).alias("end"), F.xxhash64(part).alias("half")) for end, part in (
            ("first", F.substr(F.col("word"), F.lit(1), half)), ("last", F.right("word", length - half)))]))
    shorter = words.select("word", "n", halves(F.char_length("word")).alias("key"))
    longer = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("less")).select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("less"), F.col("word"))
    longer = longer.select("near", "near_n", halves(F.char_length("word") - F.col("less")).alias("key"))
    ordered = (F.char_length("word") < F.char_length("near")) | (F.col("word") < F.col("near"))
    return (shorter.join(longer, "key").where(ordered & (F.char_length("near") > LONGEST) & (F.levenshtein("word", "near", 1) == 1))
                   .select("word", "n", "near", "near_n").distinct())


def _letter_before() -> Column:
    return F.substr(F.col("t"), F.col("position"), F.lit(1))


def neighbours(words: DataFrame) -> DataFrame:
    """Each pair of `words(word, n)` that differ by one inserted, deleted or replaced letter, both ways round.

    Returns (word, n, near, near_n). Words are distinct and not null.
    """
    spark = words.sparkSession
    links = _long_links(words.where(F.char_length("word") >= LONGEST))
    words = words.where(F.char_length("word") <= LONGEST)
    both = stored(words.select(F.lit(False).alias("back"), F.col("word").alias("t"), "n")
                       .unionAll(words.select(F.lit(True), F.reverse("word"), "n")), "words")
    tries = stored(_tries(both).sortWithinPartitions("depth"), "tries")
    half = F.floor(F.char_length("t") / 2)
    first = F.when(F.col("back"), F.char_length("t") - half).otherwise(half)
    lowest, deepest = both.agg(F.min(first), F.max(F.char_length("t"))).first()
    moving = None
    for level in range(lowest or 0, (deepest or -1) + 1):
        own = both.where((first <= level) & (F.char_length("t") >= level))
        states = own.select("back", "t", "n", F.lit(level).alias("position"),
                            _node(F.substr(F.col("t"), F.lit(1), F.lit(level)), F.col("back")).alias("node"), F.lit(0).alias("edits"))
        if moving is not None:
            states = states.unionAll(moving.where("ends is null").select("back", "t", "n", "position", "node", F.lit(1).alias("edits")))
        nodes = tries.where(F.col("depth") == level).drop("depth")
        moving = stored(_step(states, nodes, level), "trie-level")
        links = links.unionAll(moving.where("ends is not null").select(
            F.when(F.col("back"), F.reverse("t")).otherwise(F.col("t")).alias("word"), "n",
            F.when(F.col("back"), F.reverse("ends.word")).otherwise(F.col("ends.word")).alias("near"), F.col("ends.n").alias("near_n")))
    return links.unionAll(links.select("near", "near_n", "word", "n"))


def spelling_groups(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each of `words(word, n)` with its usual spelling: (word, form, root, n, n_near, form_n).

    `form` is the most frequent word one letter away, ties to the smallest, if it is at
    least `ratio` (above 1) times as frequent, else null. `root` is the end of the chain of
    forms, the word itself if it has none. `n_near` counts all words one letter away.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    enough = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "forms")
    chains = stored(formed.where("form is not null").select("word", F.col("form").alias("root")), "chains")
    while True:
        # Each round doubles the part of a chain that `root` has followed.
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(chains.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "chains")
        chains = longer.select("word", "root")
        if longer.where("further is not null").isEmpty():
            break
    return (formed.join(chains, "word", "left")
                  .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def word_counts(docs: DataFrame, word: Column, least_letters: int = 5, least_times: int = 3) -> DataFrame:
    """Occurrences of each word of `docs`, where `word` is a column of one word per row, as (word, n).

    Shorter words and rarer ones are left out.
    """
    return (docs.select(word.alias("word")).where(F.char_length("word") >= least_letters)
                .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_times))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which get a made-up typo first."""
    runs = read_table(spark, data_dir, "documents").select("doc_id", F.explode(letter_runs(F.col("text"))).alias("run"))
    return spelling_groups(stored(word_counts(runs, with_typos(F.col("run"), F.col("doc_id"))), "word-counts"))
