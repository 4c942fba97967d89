"""Document fingerprints that feel edits: order MinHash in built-in expressions.

Runs of words are numbered by occurrence and hashed. Each entry of a fingerprint takes the
two smallest under an order of its own, puts them back into text order and hashes the pair.
Two texts share an entry only if they hold the same runs in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.llm.common import stored

ENTRIES = 64
_PLACE_BITS = 24
_HASH = -1 << _PLACE_BITS
_BIN_BITS = 58  # what is above parts all hashes into 64 bins
PART_ROWS = 2_000
PART_BOUNDS = 500


def fingerprints(df: DataFrame, text: str, name: str, run_words: int = 2) -> DataFrame:
    """Add the fingerprint of a text column: an array of 64 integers, all 0 without words.

    Null counts as empty, and a text of fewer words than a run is one run. Equal texts have
    equal fingerprints. The cost is two sorts of numbers for each text, inside its row.

    A run's hash (40 bits) and its place (24 bits) are sorted as one number. In texts of
    over 16 million words places are rounded, which blurs only the order of close runs.
    The orders of the entries are rotations of one hash order: entry i takes the runs that
    follow the i-th of 64 equally spaced points, round the end if need be.
    """
    col, top = F.col, _PLACE_BITS
    words = F.array_remove(F.split(F.coalesce(col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    n_runs = F.greatest(F.size("_words") - run_words + 1, F.least(F.size("_words"), F.lit(1)))

    def placed(hashed: Column, place: Column) -> Column:
        return hashed.bitwiseAND(F.lit(_HASH)).bitwiseOR(place)

    def run(word: Column, i: Column) -> Column:
        rest = (F.get(col("_words"), i + k) for k in range(1, run_words))
        return placed(F.xxhash64(word, *rest), F.floor(i / col("_scale")).cast("long"))

    def begins(array: str, bits: int) -> Column:
        """Where a sorted array's numbers first differ above the lowest ``bits``."""
        new = F.transform(array, lambda x, i: F.when((i == 0) | (
            F.shiftright(x, bits) != F.shiftright(F.get(col(array), i - 1), bits)), i).otherwise(-1))
        return F.filter(new, lambda i: i >= 0)

    def numbered(begin: Column, k: Column) -> Column:
        """The occurrences of one run, hashed with their numbers."""
        end = F.coalesce(F.get(col("_begins"), k + 1), F.size("_runs"))
        return F.transform(F.slice("_runs", begin + 1, end - begin), lambda x, i: placed(
            F.xxhash64(F.shiftright(x, top), i), x.bitwiseAND(F.lit(~_HASH))))

    def bin_of(i: Column) -> Column:
        return (F.shiftright(F.get(col("_order"), i), _BIN_BITS) + ENTRIES // 2).cast("int")

    def repeated(begin: Column, k: Column) -> Column:
        """The first run at or after the points since the last bin that has any."""
        return F.array_repeat(begin, bin_of(begin) - F.coalesce(bin_of(F.get(col("_bins"), k - 1)), F.lit(-1)))

    def entry(i: Column) -> Column:
        a = F.get(col("_order"), i)
        b = F.get(col("_order"), (i + 1) % F.size("_order"))
        first = a.bitwiseAND(F.lit(~_HASH)) <= b.bitwiseAND(F.lit(~_HASH))
        a, b = F.shiftright(a, top), F.shiftright(b, top)
        return F.when(first, F.hash(a, b)).otherwise(F.hash(b, a))

    after = F.array_repeat(F.lit(0), ENTRIES - 1 - bin_of(F.size("_order") - 1))
    steps = {
        "_words": words, "_scale": F.ceil((F.size("_words") + 1) / (1 << top)),
        "_runs": F.sort_array(F.transform(F.slice("_words", F.lit(1), n_runs), run)),
        "_begins": begins("_runs", top),
        "_order": F.sort_array(F.flatten(F.transform("_begins", numbered))),
        "_bins": begins("_order", _BIN_BITS),
        "_firsts": F.concat(F.flatten(F.transform("_bins", repeated)), after),
        name: F.when(F.size("_words") == 0, F.array_repeat(F.lit(0), ENTRIES))
        .otherwise(F.transform("_firsts", entry)),
    }
    kept = df.columns
    for step, value in steps.items():
        df = df.withColumn(step, value)
    return df.select(*kept, name)


def likeness(a: Column, b: Column) -> Column:
    """The share of entries that two fingerprints have in common, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / ENTRIES


def as_text(print_: Column) -> Column:
    """A fingerprint as 512 hexadecimal digits."""
    return F.lower(F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(
        x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def _in_ranges(docs: DataFrame) -> DataFrame:
    """Deal rows into ranges of ``doc_id`` (``_part``), each closed by its outer neighbour.

    That is a copy (``_copy``) of the first row, in descending order, of the range below; the
    lowest range gets the first row of all. Only ids are read to place the bounds. There are
    at most 500 measured bounds, and evenly spaced ones between them.
    """
    parts = -(-docs.count() // PART_ROWS)
    measured = max(1, min(parts, PART_BOUNDS))
    cuts = docs.approxQuantile("doc_id", [i / measured for i in range(measured)], 0.0005) if parts else []
    cuts = F.lit(sorted({int(x) for x in cuts}) or [0])
    at = F.greatest(F.size(F.filter(cuts, lambda cut: cut <= F.col("doc_id"))), F.lit(1)) - 1
    width = F.coalesce(F.get(cuts, at + 1) - F.get(cuts, at), F.lit(1))
    even = -(-parts // measured)
    inner = F.least(F.floor((F.col("doc_id") - F.get(cuts, at)) / width * even), F.lit(even))
    rows = docs.withColumn("_part", at.cast("long") * (even + 1) + F.greatest(F.coalesce(inner, F.lit(0)), F.lit(0)))
    by_part = Window.orderBy("_part")  # over one row for each range
    target = F.coalesce(F.lead("_part").over(by_part), F.first("_part").over(by_part))
    heads = stored(rows.groupBy("_part").agg(F.max("doc_id").alias("doc_id"))
                   .select("doc_id", target.alias("_part")), "heads")  # its known size lets Spark choose the join
    copies = docs.join(heads, "doc_id").select(*docs.columns, "_part", F.lit(True).alias("_copy"))
    return rows.withColumn("_copy", F.lit(False)).unionByName(copies)


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited form of it and the next text, and compare them.

    The edited form has the last third of its characters replaced by the first as many of
    the next document in descending ``doc_id``; after the last comes the first, and a lone
    document is its own next. Returns for every row ``doc_id``, ``n_chars``, ``edited`` (the
    text), ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null
    texts count as empty. Rows that share an id follow each other in no fixed order.
    """
    rows = _in_ranges(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    rows = fingerprints(rows, "text", "fingerprint")
    order = Window.partitionBy("_part").orderBy("_copy", F.desc("doc_id"))
    n = F.length("text")
    replaced = F.floor(n / 3).cast("int")
    following = F.coalesce("next_text", F.lit(""))
    edited = F.concat(F.col("text").substr(F.lit(1), n - replaced), following.substr(F.lit(1), replaced))
    rows = (rows.withColumns({"next_text": F.lead("text").over(order), "next": F.lead("fingerprint").over(order)})
            .where(~F.col("_copy"))
            .select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint",
                    likeness(F.col("fingerprint"), F.coalesce("next", "fingerprint")).alias("near_next")))
    return fingerprints(rows, "edited", "edited_fingerprint").withColumn(
        "near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
