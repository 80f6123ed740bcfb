"""Lines that repeat, exactly or within a few edits, across documents.

Similar lines are found by a segment-partition join (Li et al., *Pass-Join: a
partition-based method for similarity joins*, 2011). Each distinct line is cut
into one segment more than the edits allowed, so a line within that distance
contains one of its segments unchanged, at nearly the same place. Segments are
indexed by length, number and content; every line looks up the few substrings
that could be a segment of a line of its own length or slightly shorter.

Candidates must also have nearly equal letter counts and share nearly all parts
of a finer division, which settles most of those that differ in more places. The others are verified by a banded, bit-parallel edit distance. Only diagonals
within the threshold matter, so the reachable ones for each number of edits are
a few bits of one number, and a character moves all of them at once.

Only the groups of linked lines are wanted, not all links. Where more than a few lines share a
segment, they are not all compared with each other: the line seen most often is
compared with the others first, which usually links a whole group of near copies at once, and from
then on only lines of different groups are compared (:func:`crowded_links`). Letter counts are part of
that join, so lines that merely share a passage are told apart before they become a pair.

All steps are built-in column functions. Lines are counted once however often
they occur, and texts are shuffled only to find the distinct ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsignal.operators.components import connected_components
from logsignal.runtime import save_table

MAX_EDITS = 2
#: White space around a line that does not belong to it.
BLANKS = " \t\r"
#: Letters whose counts rule out most candidates before their texts are compared.
LETTERS = "etaonirshdlucmpg"
#: Parts of a candidate line that are looked for in the other before their edit distance is computed.
PIECES = 8
#: Shorter lines are compared exactly: a few edits could turn them into any other.
LEAST_CHARS = 20
#: Lines with one segment in common up to which all of them are compared with each other.
CROWD = 8
#: Lines compared with all others of a crowd in the first round, as a power of two, and the growth from round to round.
FIRST_PIVOTS, PIVOT_GROWTH = 0, 4
#: Candidate lines up to which their ids are broadcast to fetch the texts; beyond it they are joined.
BROADCAST_IDS = 200_000


def occurrences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, pos (from 0), line for every line that is not blank, without white space around it.

    A document without such a line has one row with nulls.
    """
    lines = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x, i: F.struct(i.alias("pos"), F.trim(x, F.lit(BLANKS)).alias("line")))
    return docs.select(F.col(doc_id).alias("doc_id"), F.inline_outer(F.filter(lines, lambda x: x["line"] != "")))


def _segment(length: Column, number: Column, edits: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a segment; the last ones take what does not divide evenly."""
    base, longer = F.floor(length / (edits + 1)).cast("int"), (length % (edits + 1)).cast("int")
    extra = number - (F.lit(edits + 1) - longer)  # longer segments before this one; negative if it is not longer itself
    return F.lit(1) + number * base + F.greatest(F.lit(0), extra), base + (extra >= 0).cast("int")


def segment_places(edits: int) -> list[tuple[int, int, int]]:
    """(0, segment, 0) for every segment of a line."""
    return [(0, i, 0) for i in range(edits + 1)]


def probe_places(edits: int) -> list[tuple[int, int, int]]:
    """(shorter, segment, shift): where a line can hold a segment of one of equal or up to ``edits`` smaller length.

    Segment ``i`` may have moved by at most ``i`` places, as there are at most
    ``i`` edits before it if no earlier segment is unchanged; likewise for the
    edits after it, counted from the end.
    """
    return [
        (shorter, i, shift)
        for shorter in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1)
    ]


def keyed(lines: DataFrame, places: list[tuple[int, int, int]], edits: int) -> DataFrame:
    """(key, id, n): a row for each of ``places`` in every line.

    The places become rows before their keys are computed: one expression for each key in
    a single row would make a method too long for the JVM to compile, which takes several times as long.
    In lines of one byte a character, parts are cut out as bytes, which spares counting characters up to them.
    """
    place = F.explode(F.array(*[F.struct(*[F.lit(v).alias(name) for name, v in zip(("shorter", "segment", "shift"), p)]) for p in places]))
    narrow = F.when(F.octet_length("line") == F.char_length("line"), F.col("line").cast("binary"))
    each = lines.select("id", "line", F.char_length("line").alias("n"), narrow.alias("bytes")).select("*", place.alias("at"))
    length = F.col("n") - F.col("at.shorter")
    start, size = _segment(length, F.col("at.segment"), edits)
    of = lambda text: F.xxhash64(length, F.col("at.segment"), F.substring(F.col(text), start + F.col("at.shift"), size))
    return each.select(F.when(F.col("bytes").isNotNull(), of("bytes")).otherwise(of("line")).alias("key"), "id", "n")


def shares_pieces(a: Column, b: Column, edits: int) -> Column:
    """Whether ``b`` has nearly all of PIECES equal parts of ``a`` about where they stand in ``a``.

    An edit changes one part and moves the later ones by one place, so strings
    within the threshold always pass. Most others are told apart here, without
    going through their characters.
    """
    size = F.floor(F.char_length(a) / PIECES).cast("int")
    found = []
    for k in range(PIECES):
        start = size * k + 1
        around = F.substring(b, F.greatest(start - edits, F.lit(1)), size + 2 * edits)
        found.append(F.contains(around, F.substring(a, start, size)).cast("int"))
    return reduce(lambda x, y: x + y, found) >= PIECES - edits


def letter_counts(line: Column) -> Column:
    """How often each of LETTERS occurs in a line."""
    return F.array(*[F.char_length(line) - F.char_length(F.replace(line, F.lit(c), F.lit(""))) for c in LETTERS])


def counts_allow(a: Column, b: Column, edits: int) -> Column:
    """Whether two lines' letter counts leave at most ``edits`` edits possible; an edit changes two counts at most."""
    return reduce(lambda x, y: x + y, [F.abs(a[k] - b[k]) for k in range(len(LETTERS))]) <= 2 * edits


def common_prefix(a: Column, b: Column) -> Column:
    """Number of characters two strings begin alike with, by binary search."""
    shorter = F.least(F.char_length(a), F.char_length(b))
    steps = F.array(*[F.lit(1 << k) for k in range(26, -1, -1)])

    def longer(n: Column, step: Column) -> Column:
        same = F.substring(a, n + 1, step) == F.substring(b, n + 1, step)
        return F.when((n + step <= shorter) & same, n + step).otherwise(n)

    return F.aggregate(steps, F.lit(0), longer)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two strings are at most ``edits`` single-character edits apart.

    The common beginning is skipped. Then bit ``d`` of field ``e`` of one number
    says that with ``e`` edits the beginning of ``b`` read so far was turned
    into the beginning of ``a`` that is ``d - edits`` characters longer. A
    character of ``b`` moves all bits at once; no bit left means too many edits,
    and the rest is skipped.
    """
    width, rest = 2 * edits + 1, 1 << 30
    stride = width + 1  # a spare bit catches what leaves a field
    fields = [1 << e * stride for e in range(edits + 1)]
    inside = F.lit(sum(((1 << width) - 1) * f for f in fields)).cast("long")

    def characters(skipped: Column) -> Column:
        left = lambda x: F.split(F.substring(x, skipped + 1, F.lit(rest)), "")
        n = F.char_length(b) - skipped
        places = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        return F.struct(left(a).alias("a"), left(b).alias("b"), places.alias("places"))

    def move(reached: Column, same: Column) -> Column:
        spent = F.shiftleft(reached, stride)  # one edit more: swapped, or left out of b
        now = reached.bitwiseAND(same).bitwiseOR(spent).bitwiseOR(F.shiftright(spent, 1)).bitwiseAND(inside)
        left_out = [F.shiftleft(now, k * (stride + 1)).bitwiseAND(inside) for k in range(1, edits + 1)]  # of a
        return reduce(lambda x, y: x.bitwiseOR(y), left_out, now)

    def step(chars: Column, reached: Column, j: Column) -> Column:
        c = F.get(chars["b"], j)
        same = [F.when(F.get(chars["a"], j + (d - edits)) == c, sum(f << d for f in fields)).otherwise(0) for d in range(width)]
        bits = reduce(lambda x, y: x + y, same).cast("long")
        named = F.transform(F.array(F.struct(reached.alias("r"), bits.alias("s"))), lambda x: move(x["r"], x["s"]))
        return F.when(reached == 0, reached).otherwise(named[0])

    start = F.lit(sum((((1 << (e + 1)) - 1) << edits & (1 << width) - 1) * f for e, f in enumerate(fields))).cast("long")
    difference = F.char_length(a) - F.char_length(b)
    whole = F.get(F.array(*[F.lit(fields[-1] << d).cast("long") for d in range(width)]), difference + edits)
    # Arrays of one element name a value, so that it is computed once and not at every use.
    split = F.transform(F.array(common_prefix(a, b)), characters)
    reached = F.transform(split, lambda c: F.aggregate(c["places"], start, lambda r, j: step(c, r, j)))[0]
    return (F.abs(difference) <= edits) & F.coalesce(reached.bitwiseAND(whole) != 0, F.lit(False))


def entries(lines: DataFrame, edits: int) -> tuple[DataFrame, DataFrame]:
    """(key, a, n_a) of the segments of all lines and (key, b, n_b) of the substrings they look up."""
    index = keyed(lines, segment_places(edits), edits).withColumnsRenamed({"id": "a", "n": "n_a"})
    probe = keyed(lines, probe_places(edits), edits).withColumnsRenamed({"id": "b", "n": "n_b"})
    return index, probe


def candidates(index: DataFrame, probe: DataFrame) -> DataFrame:
    """a, b: every two lines that meet at a key, once."""
    met = index.join(probe, "key").where((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b"))))
    return met.select("a", "b").distinct()


def described(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``lines`` named by ``ids`` (id, repeats allowed), with their letter counts as ``counts``."""
    ids = save_table(ids.distinct(), "candidate-lines")
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return save_table(lines.join(wanted, "id", "left_semi").select("*", letter_counts(F.col("line")).alias("counts")), "candidate-texts")


def near_pairs(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """The ``pairs`` (a, b) of lines (id, line) that are at most ``edits`` edits apart."""
    pairs = save_table(pairs, "similar-line-candidates")
    texts = described(lines, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    # Numbers settle most pairs, so texts are only joined to the few that are left.
    counts = lambda side: texts.select(F.col("id").alias(side), F.col("counts").alias(f"counts_{side}"))
    possible = pairs.join(counts("a"), "a").join(counts("b"), "b").where(counts_allow(F.col("counts_a"), F.col("counts_b"), edits))
    near = save_table(possible.select("a", "b"), "possible-pairs")
    of = lambda side: texts.select(F.col("id").alias(side), F.col("line").alias(f"line_{side}"))
    checked = near.join(of("a"), "a").join(of("b"), "b")
    a, b = F.col("line_a"), F.col("line_b")
    return checked.where(shares_pieces(a, b, edits)).where(within_edits(a, b, edits)).select("a", "b")


def similar_lines(lines: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """a, b: ids of distinct lines (id, line) at most ``edits`` edits apart, each pair once."""
    return near_pairs(candidates(*entries(lines, edits)), lines, edits)


def crowded_links(members: DataFrame, lines: DataFrame, links: DataFrame, edits: int) -> DataFrame:
    """``links`` and as many more as connect all lines within ``edits`` edits that meet at a crowded key.

    ``members`` holds (key, id, seen, counts), ``seen`` being how often the line occurs.
    In each round some lines of every key, those seen most often, are compared with
    all lines of other groups there, and need not be looked at again. Near copies
    soon are one group, and a key whose lines are all in one group is done. The number
    of lines compared grows from round to round, so the rounds are few.
    """
    by_seen = Window.partitionBy("key").orderBy(F.col("seen").desc(), "id")
    members = save_table(members.withColumn("rank", F.row_number().over(by_seen)).select("key", "id", "rank", "counts"), "crowded-keys")
    done, pivots = 0, 1 << FIRST_PIVOTS
    while True:
        groups = connected_components(links, "a", "b").select(F.col("vertex").alias("id"), "component")
        grouped = members.where(F.col("rank") > done).join(groups, "id", "left").select("key", "id", "rank", "counts", F.coalesce("component", "id").alias("group"))
        mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
        left = save_table(grouped.join(mixed, "key", "left_semi"), "crowds")
        if not left.limit(1).count():
            return links
        pivot = left.where(F.col("rank") <= done + pivots).select(
            "key", F.col("id").alias("a"), F.col("rank").alias("at"), F.col("group").alias("of"), F.col("counts").alias("counts_a")
        )
        apart = (F.col("rank") > F.col("at")) & (F.col("group") != F.col("of"))
        met = left.join(pivot, "key").where(apart & counts_allow(F.col("counts"), F.col("counts_a"), edits))
        new = near_pairs(met.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct(), lines, edits)
        links = save_table(links.unionByName(new), "line-links")
        done, pivots = done + pivots, pivots << PIVOT_GROWTH


def line_groups(lines: DataFrame, edits: int = MAX_EDITS, crowd: int = CROWD) -> DataFrame:
    """id, component for every line (id, line, seen) with another within ``edits`` edits.

    Lines linked by steps of at most that many edits have the same component.
    """
    index, probe = entries(lines, edits)
    crowded = save_table(index.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd).select("key"), "crowded")
    links = save_table(near_pairs(candidates(index.join(crowded, "key", "left_anti"), probe), lines, edits), "line-links")
    # A line also looks up its own segments, so those who look up a key are all who have it.
    members = save_table(probe.join(crowded, "key", "left_semi").select("key", F.col("b").alias("id")).distinct(), "crowd-members")
    members = members.join(described(lines, members.select("id")).select("id", "seen", "counts"), "id")
    return connected_components(crowded_links(members, lines, links, edits), "a", "b").select(F.col("vertex").alias("id"), "component")


def repeated_lines(
    docs: DataFrame, edits: int = MAX_EDITS, least_chars: int = LEAST_CHARS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per doc_id: doc_id, n_lines, repeated.

    ``n_lines`` counts the lines that are not blank; ``repeated`` lists the
    positions (from 0, blank lines counted) of those that repeat an earlier
    line: one of a smaller doc_id, or further up in the same document. Lines
    are the same if linked by steps of at most ``edits`` edits; those of fewer
    than ``least_chars`` characters only if equal. Null, empty and blank texts have no
    lines, and a row that says so. Rows repeated under one id are read as one document, in which each
    line comes again; rows without an id come before all others.

    Lines are told apart by a 64-bit hash. A line that very many documents
    share makes a hot key in the join with its first occurrence, which adaptive
    execution splits.
    """
    found = occurrences(docs, doc_id, text)
    marked = save_table(found.select("doc_id", "pos", F.when(F.col("line").isNotNull(), F.xxhash64("line")).alias("id")), "lines")
    each = docs.select(F.explode(F.split(F.col(text), "\n")).alias("line")).select(F.trim("line", F.lit(BLANKS)).alias("line"))
    counted = each.where((F.char_length("line") >= least_chars) & (F.col("line") != "")).groupBy("line").agg(F.count(F.lit(1)).alias("seen"))
    distinct = save_table(counted.select(F.xxhash64("line").alias("id"), "line", "seen"), "distinct-lines")
    groups = line_groups(distinct, edits)
    grouped = save_table(
        marked.join(groups, "id", "left").select("doc_id", "pos", F.coalesce("component", "id").alias("line_group")), "line-groups"
    )
    first_doc = grouped.groupBy("line_group").agg(F.min(F.struct("doc_id", "pos")).alias("first"))
    again = ~F.struct("doc_id", "pos").eqNullSafe(F.col("first"))
    return (
        grouped.join(first_doc, "line_group", "left")
        .select("doc_id", "line_group", F.when(again, F.col("pos")).alias("pos"))
        .groupBy("doc_id")
        .agg(F.count("line_group").alias("n_lines"), F.sort_array(F.collect_list("pos")).alias("repeated"))
    )
