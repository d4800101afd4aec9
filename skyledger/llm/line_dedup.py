"""Delete runs of lines that occurred earlier in the corpus, found by winnowing over line hashes.

Winnowing is from Schleimer, Wilkerson and Aiken (2003). A *window* is a run of lines that is just long enough
to count, and its *fingerprint* is its least line hash. Equal windows choose the same line, so a repeated run is
certain to share a fingerprint with its original, while the lines that no window chooses are never looked up.

Positions that share a fingerprint are then extended up and down. They are not compared pair by pair, which a
footer on a third of all pages would not allow. Instead each step of the extension is hashed and grouped, which
compares a position with all earlier ones at once. Steps that overlap join into the whole repeated run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    btrim,
    col,
    collect_set,
    element_at,
    explode,
    flatten,
    inline,
    isnull,
    length,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.columns import (
    WHITESPACE,
    document_key,
    index_range,
    let,
    text_or_empty,
    unique_column_name,
)
from skyledger.llm.salting import SaltedRows
from skyledger.runtime.scratch import materialize, staging


@dataclass(frozen=True)
class MinRunLength:
    """A run counts if it has at least ``lines`` lines, or at least ``chars`` code points in fewer lines."""

    lines: int = 3
    chars: int = 200

    def __post_init__(self):
        if self.lines < 1 or self.chars < 1:
            raise ValueError("a run needs at least one line and one character")

    def window_sizes(self) -> range:
        """Windows of these sizes overlap all along a run that counts, so they also span its blank lines."""
        return range(1, max(self.lines, 2) + 1)

    def reached_by(self, run: Column) -> Column:
        chars = aggregate(run["chars"], lit(0), lambda total, more: total + more)
        return (F.size(run) >= self.lines) | (chars >= self.chars)


def deduplicate_line_runs(
    docs: DataFrame,
    least: MinRunLength = MinRunLength(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str = "n_deleted_lines",
) -> DataFrame:
    """Delete from each text the runs of lines that also began earlier, and add their number of lines.

    Earlier means in a document with a smaller id, or higher up in the same one, so the first occurrence of every
    line stays. Lines end at a line feed and are compared without the white space around them. Blank lines neither
    count nor interrupt a run, and go with a run that surrounds them. Texts of any length are compared whole, by 96
    bits of hash a line.

    Null and empty texts stay as they are, and a text that loses every line becomes empty. Null ids come last, and a
    digest of the text decides between equal ids. Rows equal in id and text are one document and fare alike.
    """
    document = document_key(id_column, text_column)
    key = unique_column_name(docs, "document")
    deleted = unique_column_name(docs, "deleted")
    with staging(docs.sparkSession) as stage:
        hashed = stage(
            docs.select(
                document.alias("document"), _hashed_lines(text_column).alias("lines")
            )
        )
        matches = _shared_positions(stage(_winnow(hashed, least)))
        windows = stage(_expand_matches(hashed.join(matches, "document"), least))
        deletions = materialize(_find_duplicate_lines(windows).toDF(key, deleted))

    def remaining(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(index_range(F.size(lines)), deleted), lambda at: lines[at]
            ),
            "\n",
        )

    text = when(isnull(deleted), col(text_column)).otherwise(
        let(split(text_column, "\n"), remaining)
    )
    count = when(isnull(deleted), 0).otherwise(F.size(deleted)).cast("long")
    # The deletions grow with the corpus and compress very well, so their size on disk must not get them broadcast.
    joined = docs.join(deletions.hint("merge"), document == col(key), "left")
    return joined.withColumns({text_column: text, count_column: count}).drop(
        key, deleted
    )


def _hashed_lines(text_column: str) -> Column:
    """The lines that are not blank. ``number`` counts all lines of the text and ``position`` only these."""
    trimmed = transform(
        split(text_or_empty(text_column), "\n"),
        lambda line, number: struct(
            btrim(line, lit(WHITESPACE)).alias("text"), number.alias("number")
        ),
    )
    return transform(
        F.filter(trimmed, lambda line: line["text"] != ""),
        lambda line, position: struct(
            xxhash64(line["text"]).alias("hash"),
            position.alias("position"),
            F.hash(line["text"]).alias("second_hash"),
            length(line["text"]).alias("chars"),
            line["number"].alias("number"),
        ),
    )


def _winnow(hashed: DataFrame, least: MinRunLength) -> DataFrame:
    """The fingerprints of each document and their positions: the least hash of every window, the first of equals."""
    lines = col("lines")

    def chosen(start: Column) -> Column:
        runs = array(
            *(F.slice(lines, start + 1, size) for size in least.window_sizes())
        )
        return transform(
            F.filter(runs, least.reached_by),
            lambda window: array_min(window)["position"],
        )

    positions = array_distinct(flatten(transform(index_range(F.size(lines)), chosen)))
    fingerprints = transform(positions, lambda at: struct(lines[at]["hash"], at))
    return hashed.select(
        "document", inline(fingerprints).alias("fingerprint", "position")
    )


def _shared_positions(fingerprints: DataFrame) -> DataFrame:
    """Per document, the ``positions`` of the fingerprints that were also chosen somewhere else."""
    salted = SaltedRows(fingerprints, ["fingerprint"], ["document"])
    shared = salted.join(
        salted.groups(F.count("*").alias("found")).filter("found > 1"), "left_semi"
    )
    return shared.groupBy("document").agg(collect_set("position").alias("positions"))


def _expand_matches(matches: DataFrame, least: MinRunLength) -> DataFrame:
    """Grow each matched position upwards and downwards into every window that has it as its fingerprint."""
    lines = col("lines")

    def windows_around(at: Column) -> Column:
        runs = [
            when(
                (at >= up) & (at - up + size <= F.size(lines)),
                F.slice(lines, at - up + 1, size),
            )
            for size in least.window_sizes()
            for up in range(size)
        ]
        return F.filter(
            array(*runs),
            lambda run: (array_min(run)["position"] == at) & least.reached_by(run),
        )

    def described(window: Column) -> Column:
        return struct(
            array_min(window["hash"]).alias("fingerprint"),
            xxhash64(window["hash"], window["second_hash"]).alias("extension"),
            element_at(window, 1)["number"].alias("first"),
            element_at(window, -1)["number"].alias("last"),
        )

    windows = flatten(transform("positions", windows_around))
    return matches.select("document", inline(transform(windows, described)))


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Per document, the numbers of the lines in windows that have an earlier equal."""
    salted = SaltedRows(windows, ["fingerprint", "extension"], ["document"])
    place = struct("document", "first")
    repeated = salted.groups(
        F.min(place).alias("original"), F.count("*").alias("found")
    ).filter("found > 1")
    later = salted.join(repeated).filter(place != col("original"))
    numbers = later.select(
        "document", explode(sequence("first", "last")).alias("number")
    )
    return numbers.groupBy("document").agg(collect_set("number"))
