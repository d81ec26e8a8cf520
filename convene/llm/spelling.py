"""Spelling variants: words one letter apart, found by walking a trie as a table, and the usual form of each.

The words of each length form two tries, one over their letters and one over the letters
backwards. A trie is a table of edges, keyed by the letters that lead to a node. The search keeps a
table of states (word, position, node, edits) and joins it with the edges of the next level
until no state is left: a state follows the edge of its own next letter, and one without an edit
may also take a larger letter in its place, or skip a letter on its way to a word that is shorter by one.

Searches start in the middle of a word. An edit lies in the second half of either the
letters or the letters backwards, so the two searches together miss none, and no state
ever visits the crowded nodes near a root.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.operators.common import materialize
from convene.session import table_path

#: Fewest letters of a word.
LETTERS = 6
#: Fewest occurrences of a word.
OCCURRENCES = 5
#: A word's form occurs at least this many times as often as the word.
RATIO = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, column: str = "text", letters: int = LETTERS) -> DataFrame:
    """One row for each run of at least ``letters`` Latin letters in a text: the column ``word`` beside those of ``docs``.

    Only A-Z are lower-cased. The text itself is left out. Null and empty texts have no runs.
    """
    run = F.explode(F.regexp_extract_all(column, F.lit(f"[A-Za-zÀ-ÿ]{{{letters},}}"), 0))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (column, "word")]
    plain = F.length("word") == F.octet_length("word")
    lowered = F.when(plain, F.lower("word")).otherwise(F.translate("word", _UPPER, _UPPER.lower()))
    return docs.select(*others, run.alias("word")).withColumn("word", lowered)


def word_counts(runs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """The words of ``runs(word)`` with at least so many letters and occurrences: ``word, n``."""
    words = runs.where(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return words.where(F.col("n") >= occurrences)


def _both_ways(words: DataFrame) -> DataFrame:
    """Every word's letters forwards and backwards: ``backwards, letters, n``."""
    ways = F.array(
        F.struct(F.lit(False).alias("backwards"), F.col("word").alias("letters")),
        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("letters")),
    )
    return words.select(F.inline(ways), "n")


def _edges(ways: DataFrame) -> DataFrame:
    """Edges of the lower half of all tries, by level.

    ``size`` is the length of the trie's words and ``node`` the letters before the edge. ``below`` is the first word
    below it, ``n`` that word's count, and ``only`` is true if it is the only one.
    """
    size = F.length("letters")
    steps = ways.select("backwards", size.alias("size"), "letters", "n", F.explode(F.sequence(F.floor(size / 2), size - 1)).alias("depth"))
    return (
        steps.groupBy(
            (F.col("depth") - F.floor(F.col("size") / 2)).cast("int").alias("level"),
            "backwards",
            "size",
            F.substring("letters", F.lit(1), F.col("depth")).alias("node"),
            F.substring("letters", F.col("depth") + 1, F.lit(1)).alias("letter"),
        )
        .agg(F.min(F.struct("letters", "n")).alias("first"), F.count(F.lit(1)).alias("words"))
        .select("level", "backwards", "size", "node", "letter", "first.*", (F.col("words") == 1).alias("only"))
        .withColumnsRenamed({"letters": "below", "n": "n_below"})
    )


def _first_states(ways: DataFrame) -> DataFrame:
    """Every word halfway down the trie of its own length and that of the words shorter by one."""
    size = F.explode(F.array(F.length("letters"), F.length("letters") - 1)).alias("size")
    start = F.floor(F.col("size") / 2).cast("int")
    return (
        ways.select("backwards", "letters", "n", size)
        .where("size > 0")
        .select("*", start.alias("position"), F.substring("letters", F.lit(1), start).alias("node"), F.lit(0).alias("edits"))
    )


def _next_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one level further down. ``found`` is a word one edit away, once no other lies below."""
    own = F.substring("letters", F.col("position") + 1, F.lit(1))
    after = F.substring("letters", F.col("position") + 2, F.lit(1))
    same_size = F.col("size") == F.length("letters")
    follows = F.col("letter") == own
    untouched = F.col("edits") == 0
    # Of a repeated letter the last one is skipped, so that there is one way to each word.
    replaces = untouched & same_size & (F.col("letter") > own)
    skips = untouched & ~same_size & (F.col("letter") == after) & (own != after)
    moved = states.join(edges, ["backwards", "size", "node"]).where(follows | replaces | skips)
    near = F.when(F.col("only"), F.col("below"))
    return moved.select(
        "backwards",
        "letters",
        "n",
        "size",
        (F.col("position") + F.when(skips, 2).otherwise(1)).alias("position"),
        F.concat("node", "letter").alias("node"),
        (F.col("edits") + F.when(follows, 0).otherwise(1)).alias("edits"),
        near.alias("found"),
        F.when(F.col("only"), F.col("n_below")).alias("n_found"),
    ).where("found is null or levenshtein(letters, found) = 1")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words(word, n)`` that differ by one inserted, deleted or replaced letter.

    Returns ``word, n, near, n_near``, each pair in both orders. Expects each word once; a letter is a code point.
    """
    ways = _both_ways(words)
    edges = materialize(_edges(ways).sortWithinPartitions("level"))
    states, found, level = _first_states(ways), None, 0
    while True:
        reached = materialize(_next_states(states, edges.where(F.col("level") == level).drop("level")))
        ended = reached.where("found is not null")
        found = ended if found is None else found.unionByName(ended)
        states = reached.where("found is null").drop("found", "n_found")
        level += 1
        if states.isEmpty():
            break
    there = [F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)) for c in ("letters", "found")]
    pairs = found.select(there[0].alias("word"), "n", there[1].alias("near"), F.col("n_found").alias("n_near"))
    back = pairs.select(F.col("near").alias("word"), F.col("n_near").alias("n"), F.col("word").alias("near"), F.col("n").alias("n_near"))
    return pairs.unionByName(back).distinct()


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """The last word on the way from each word of ``forms(word, form)`` over forms: ``word, root``.

    Counts grow by ``RATIO`` with each form, so the most frequent word's count ``most`` bounds the steps. Each round doubles them.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(max(most, RATIO), RATIO)))):
        roots = materialize(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def spelling_forms(words: DataFrame) -> DataFrame:
    """The usual form of every word of ``words(word, n)``: ``word, form, root, n, n_near, form_n``.

    ``n_near`` counts the words one letter away. The most frequent of them (ties: the smallest) is the word's ``form`` if
    it occurs ``RATIO`` times as often. ``root`` follows forms to the last; it is the word itself if it has no form.
    """
    words = materialize(words)
    best = F.min(F.struct((-F.col("n_near")).alias("less"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = -F.col("best.less") >= RATIO * F.col("n")
    near = materialize(
        near.select(
            "word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
        )
    )
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _roots(near.where("form is not null"), most)
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word of ``documents`` with six letters and five occurrences or more."""
    return spelling_forms(word_counts(letter_runs(spark.read.parquet(table_path(folder, "documents")))))
