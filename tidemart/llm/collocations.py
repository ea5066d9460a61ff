"""Phrases whose words stand together far more often than their parts would by chance.

A phrase of n+1 words is the overlap of two phrases of n words: the one without
its last word and the one without its first. It can only be frequent if both
are. So texts are reduced to the numbers of their frequent phrases, and each
round looks at neighbouring numbers only.

Counting is a merge of sorted streams: a block of text sends its distinct pairs
to the bins they belong to, a bin sorts what it gets and adds up equal pairs,
and tells the blocks which of theirs are frequent. The count of a phrase then
meets the counts of its parts in two merge joins, by its beginning and by its
end, which also say how often its extensions occur.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.byte_bpe import squeezed, unsqueezed
from tidemart.session import checkpointed, fresh_path
from tidemart.sources.tables import read_table

LEAST_COUNT = 100
LONGEST = 5
BEST = 2000
# Words in a block of text, and distinct words or pairs in a bin, about.
BLOCK_WORDS = 1 << 21
BIN_ENTRIES = 1 << 20

# A byte that no UTF-8 text holds marks where a piece of text ends.
END = b"\xff"
LOWER_AND_CUT = bytes(0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
NONE = 0xFFFFFFFF

WORD_BLOCKS = "block bigint, lang string, numbers binary, words binary, counts binary, n_words bigint, n_distinct bigint"
BLOCKS = "block bigint, numbers binary, phrases binary, size bigint"
SENT_WORDS = "bin int, lang string, block bigint, keys binary, words binary, counts binary"
SENT_PAIRS = "bin int, block bigint, keys binary, lefts binary, rights binary, counts binary"
# What a bin returns: its frequent phrases, and for each block the keys it sent of them with their new numbers.
FOUND = "block bigint, keys binary, phrases binary, id bigint, lang string, word string, left_id bigint, right_id bigint, f bigint"
FOUND_COLUMNS = [c.split()[0] for c in FOUND.split(", ")]


def _sorted_keys(keys: np.ndarray) -> bytes:
    """Ascending keys by their differences, which take less space."""
    return squeezed(np.diff(keys, prepend=np.uint64(0)))


def _keys(data: bytes) -> np.ndarray:
    return np.cumsum(unsqueezed(data, "<u8"), dtype="<u8")


def _joined(parts: pd.Series, kind: str) -> np.ndarray:
    return np.concatenate([unsqueezed(x, kind) for x in parts])


class _Numbers(dict):
    """Numbers of words in the order of their first appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) - 1  # the mark of an end has no number
        return number


def word_blocks(texts: DataFrame, block_words: int) -> DataFrame:
    """Blocks of about ``block_words`` words of one language, as numbers into the block's list of words."""

    def numbered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        block, known, parts, sizes = TaskContext.get().partitionId() << 32, {}, defaultdict(list), defaultdict(int)

        def flushed(lang: str) -> pd.DataFrame:
            nonlocal block
            numbers, words = np.concatenate(parts.pop(lang)), known.pop(lang)
            del sizes[lang], words[END]
            counts = np.bincount(numbers[numbers != NONE], minlength=len(words)).astype("<i8")
            row = (block, lang, squeezed(numbers), b"\n".join(words), squeezed(counts), int(counts.sum()), len(words))
            block += 1
            return pd.DataFrame([row], columns=[c.split()[0] for c in WORD_BLOCKS.split(", ")])

        for frame in frames:
            size = frame["text"].str.len().cumsum() // (1 << 20)
            for (lang, _), some in frame.groupby([frame["lang"], size], sort=False):
                found = END.join([*some["text"], b""]).translate(LOWER_AND_CUT).replace(END, b" \xff ").split()
                words = known.setdefault(lang, _Numbers({END: NONE}))
                parts[lang].append(np.fromiter(map(words.__getitem__, found), "<u4", len(found)))
                sizes[lang] += len(found)
                if sizes[lang] >= block_words:
                    yield flushed(lang)
        for lang in list(parts):
            yield flushed(lang)

    return texts.mapInPandas(numbered, WORD_BLOCKS)


def _by_bin(bins: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bin with the places of its entries."""
    order = np.argsort(bins, kind="stable")
    starts = np.flatnonzero(np.diff(bins[order], prepend=-1))
    for places in np.split(order, starts[1:]) if len(order) else []:
        yield int(bins[places[0]]), places


def _found(phrases: dict, blocks: list[tuple]) -> pd.DataFrame:
    """Rows of FOUND, with null where a column isn't given."""
    told = pd.DataFrame(blocks, columns=["block", "keys", "phrases"], dtype=object)
    rows = pd.concat([told, pd.DataFrame(phrases, dtype=object)]).reindex(columns=FOUND_COLUMNS).astype(object)
    return rows.where(rows.notna(), None)


def _id(rows: pd.DataFrame, number, bins: int):
    """Number of a bin's phrase among those of all bins, kept small so that it takes little space."""
    return number * bins + int(rows["bin"].iloc[0])


def frequent_words(blocks: DataFrame, least: int, bins: int) -> DataFrame:
    """Words found ``least`` times or more in all blocks of their language."""

    def sent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for b in frame.itertuples():
                words = b.words.split(b"\n") if b.n_distinct else []
                counts, rows = unsqueezed(b.counts, "<i8"), []
                for at, places in _by_bin(np.fromiter((zlib.crc32(w) % bins for w in words), "i8", len(words))):
                    rows.append((at, b.lang, b.block, _sorted_keys(places.astype("<u8")), b"\n".join([words[i] for i in places]), squeezed(counts[places])))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in SENT_WORDS.split(", ")])

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        total, ids = defaultdict(int), {}
        for lang, words, counts in zip(rows["lang"], rows["words"], rows["counts"]):
            for w, n in zip(words.split(b"\n"), unsqueezed(counts, "<i8").tolist()):
                total[lang, w] += n
        ids = {w: _id(rows, i, bins) for i, w in enumerate(w for w, n in total.items() if n >= least)}
        told = []
        for lang, block, keys, words in zip(rows["lang"], rows["block"], rows["keys"], rows["words"]):
            known = [ids.get((lang, w), -1) for w in words.split(b"\n")]
            new = np.array(known, "<i8")
            told.append((block, _sorted_keys(_keys(keys)[new >= 0]), squeezed(new[new >= 0])))
        frequent = {"id": list(ids.values()), "lang": [w[0] for w in ids], "word": [w[1].decode() for w in ids], "f": [total[w] for w in ids]}
        return _found(frequent, told)

    return blocks.mapInPandas(sent, SENT_WORDS).groupBy("bin").applyInPandas(counted, FOUND)


def _pairs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring numbers as one key each, and where both are there."""
    both = (numbers[:-1] != NONE) & (numbers[1:] != NONE)
    return (numbers[:-1].astype("<u8") << np.uint64(32)) | numbers[1:], both


def frequent_pairs(blocks: DataFrame, least: int, bins: int) -> DataFrame:
    """Neighbouring phrases found ``least`` times or more: the phrases that are longer by one word."""

    def sent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for b in frame.itertuples():
                keys, both = _pairs(unsqueezed(b.numbers, "<u4"))
                keys, counts = np.unique(keys[both], return_counts=True)
                ids = unsqueezed(b.phrases, "<i8")
                left, right = ids[(keys >> np.uint64(32)).astype(np.int64)], ids[(keys & np.uint64(NONE)).astype(np.int64)]
                mixed = (left.astype("u8") * np.uint64(0x9E3779B97F4A7C15) + right.astype("u8")) * np.uint64(0xD6E8FEB86659FD93)
                at = ((mixed >> np.uint64(33)) % np.uint64(bins)).astype(np.int64)
                rows = [(i, b.block, _sorted_keys(keys[p]), *map(squeezed, (left[p], right[p], counts[p]))) for i, p in _by_bin(at)]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in SENT_PAIRS.split(", ")])

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        left, right, counts = (_joined(rows[c], "<i8") for c in ("lefts", "rights", "counts"))
        order = np.lexsort((right, left))
        new = np.concatenate([[True], (np.diff(left[order]) != 0) | (np.diff(right[order]) != 0)])
        starts = np.flatnonzero(new)
        total = np.add.reduceat(counts[order], starts)
        ids = np.where(total >= least, _id(rows, np.arange(len(total)), bins), -1)
        own = np.empty(len(order), np.int64)
        own[order] = ids[np.cumsum(new) - 1]
        told, at = [], 0
        for block, keys in zip(rows["block"], rows["keys"]):
            keys = _keys(keys)
            mine = own[at : at + len(keys)]
            at += len(keys)
            if (mine >= 0).any():
                told.append((block, _sorted_keys(keys[mine >= 0]), squeezed(mine[mine >= 0])))
        some = ids >= 0
        first = order[starts[some]]
        return _found({"id": ids[some], "left_id": left[first], "right_id": right[first], "f": total[some]}, told)

    return blocks.mapInPandas(sent, SENT_PAIRS).groupBy("bin").applyInPandas(counted, FOUND)


def renumbered(blocks: DataFrame, found: DataFrame, words: bool) -> DataFrame:
    """Blocks of words (or of phrases) with numbers of the frequent phrases found in them, one word longer."""

    def merged(block: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        if block.empty or told.empty:
            return pd.DataFrame({"block": [], "numbers": [], "phrases": [], "size": []})
        numbers = unsqueezed(block["numbers"].iloc[0], "<u4")
        keys, phrases = np.concatenate([_keys(x) for x in told["keys"]]), _joined(told["phrases"], "<i8")
        order = np.argsort(keys)
        keys, phrases = keys[order], phrases[order]
        if not len(keys):
            return pd.DataFrame({"block": [], "numbers": [], "phrases": [], "size": []})
        sought, both = (numbers.astype("<u8"), numbers != NONE) if words else _pairs(numbers)
        at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
        new = np.where(both & (keys[at] == sought), at, NONE).astype("<u4")
        new = new[(new != NONE) | (np.concatenate([[NONE], new[:-1]]) != NONE)]  # one mark where several would stand
        return pd.DataFrame({"block": [block["block"].iloc[0]], "numbers": [squeezed(new)], "phrases": [squeezed(phrases)], "size": [len(new)]})

    told = found.where("block is not null").select("block", "keys", "phrases")
    return blocks.select("block", "numbers").groupBy("block").cogroup(told.groupBy("block")).applyInPandas(merged, BLOCKS)


def frequent_phrases(docs: DataFrame, text: str, lang: str, least: int, longest: int, block_words: int, bin_entries: int) -> tuple[DataFrame, list[DataFrame]]:
    """Words per language, and the frequent phrases of one word, two words and so on."""
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = fresh_path(spark, name)
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    def bins(rows: DataFrame, size: str) -> int:
        return max(1, math.ceil((rows.agg(F.sum(size)).first()[0] or 0) / bin_entries))

    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    blocks = stored(word_blocks(texts, block_words), "word-blocks")
    found = stored(frequent_words(blocks, least, bins(blocks, "n_distinct")), "words")
    words, levels = blocks.groupBy("lang").agg(F.sum("n_words").alias("n")), [found.where("id is not null")]
    for length in range(2, longest + 1):
        blocks = stored(renumbered(blocks, found, words=length == 2), f"blocks-{length - 1}")
        found = stored(frequent_pairs(blocks, least, bins(blocks, "size")), f"phrases-{length}")
        levels.append(found.where("id is not null"))
    return words, levels


def with_part_counts(levels: list[DataFrame]) -> list[DataFrame]:
    """Phrases with the counts of their beginnings (``starts``) and ends (``ends``), from one word up to the whole.

    Both are merge joins of sorted streams: phrases in the order of their
    beginning, and then of their end, with the phrases shorter by one word.
    """
    out = [levels[0].select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "f", F.array("f").alias("starts"), F.array("f").alias("ends"))]
    for level in levels[1:]:
        start = out[-1].select(F.col("id").alias("left_id"), "lang", F.col("phrase").alias("start"), "starts")
        end = out[-1].select(F.col("id").alias("right_id"), "last", "ends")
        joined = level.select("id", "left_id", "right_id", "f").join(start.hint("merge"), "left_id").join(end.hint("merge"), "right_id")
        longer = joined.select(
            "id", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "f",
            F.concat("starts", F.array("f")).alias("starts"), F.concat("ends", F.array("f")).alias("ends"),
        )
        out.append(checkpointed(longer))
    return out


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    least: int = LEAST_COUNT,
    longest: int = LONGEST,
    best: int = BEST,
    covered: int = 100,
    block_words: int = BLOCK_WORDS,
    bin_entries: int = BIN_ENTRIES,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``best`` phrases of 2 to ``longest`` words.

    ``a`` is how often the phrase occurs, at least ``least`` times, and ``n`` the
    words of its language. The score says how much oftener than by chance its two
    parts meet, times 1000, where they are cut to the lowest score; they occur
    ``l`` and ``r`` times. Phrases that a longer one contains are left out when
    it occurs ``covered`` percent as often or more. Null texts hold no words, and a
    null language is ``und``. Repeated rows count as often as they are there.
    """
    words, levels = frequent_phrases(docs, text, lang, least, longest, block_words, bin_entries)
    phrases = with_part_counts(levels)
    kept = None
    for length in range(2, longest + 1):
        level = phrases[length - 1]
        if length < longest:
            longer = levels[length].select(F.explode(F.array("left_id", "right_id")).alias("id"), "f").groupBy("id").agg(F.max("f").alias("extended"))
            level = level.join(longer, "id", "left").where(F.expr(f"extended is null or 100 * extended < {covered} * f")).drop("extended")
        cuts = ", ".join(f"named_struct('k', {k}, 'l', starts[{k - 1}], 'r', ends[{length - k - 1}])" for k in range(1, length))
        level = level.select("lang", "phrase", F.col("f").alias("a"), F.expr(f"array({cuts})").alias("cuts"))
        kept = level if kept is None else kept.unionByName(level)
    # Whole numbers of up to 38 digits, so nothing is rounded before the division.
    chance = "cast(1000 * cast(a as decimal(19, 0)) * cast(n as decimal(15, 0)) as decimal(38, 0)) div (cast(c.l as decimal(19, 0)) * cast(c.r as decimal(19, 0)))"
    scored = kept.join(words, "lang").withColumn("cut", F.expr(f"array_min(transform(cuts, c -> named_struct('score', {chance}, 'k', c.k, 'l', c.l, 'r', c.r)))"))
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn(
        "rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    )
    return ranked.where(F.col("rank") <= best).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
