"""Log probabilities of texts under a probabilistic suffix tree learned from the corpus.

The tree predicts the next symbol from the longest run of preceding symbols that it
has kept as a context.  Frequent words are symbols of their own; all other words
share a symbol for each last byte, and are told apart by their counts.

The tree covers every context of the corpus and grows with it, so it is never in one
place.  The few most frequent contexts are its trunk, which every task has.  Each branch
off the trunk is counted and grown by one task, which also gets the tokens to score there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text import mix, portions, split_words
from cardlake.plans.materialize import materialize
from cardlake.workspace import fresh_folder

# Least share of all tokens for a word that is a symbol of its own, and for a context of the trunk.
# There are at most 10,000 such words and, per depth, 1,000 such contexts.  A branch has a smaller share of the tokens.
WORD_SHARE, TRUNK_SHARE = 1e-4, 1e-3
DEPTH = 3
DISCOUNT = 0.5
# A symbol takes 14 bits, so a context of three symbols and the next one fit in 64.
BITS = 14
END = 0
# Stands where a text has no symbol, before its beginning.
NONE = (1 << BITS) - 1
# Most tokens, about, whose branches are grown together; a smaller corpus is dealt to up to ``TASKS`` groups of a least size.
# A text has a partial score from each group that its tokens are in, so from no more groups than it has tokens.
TOKENS_AT_ONCE, LEAST_TOKENS, TASKS = 3_000_000, 100_000, 64
# Bytes of text whose words are looked up together, and that a task turns into arrays at a time.
BLOCK_BYTES, BYTES_AT_ONCE = 16 << 20, 4 << 20


class Symbols:
    """Numbers of words: 0 for the end of a text, then the frequent words, then one for each last byte."""

    def __init__(self, frequent: list[str]):
        self.frequent = pa.array(frequent, pa.string())
        self.count = 1 + len(frequent) + 256

    def of(self, words: pa.Array) -> np.ndarray:
        place = pc.index_in(words, self.frequent)
        if not len(words):
            return np.array([], np.int64)
        _, offsets, data = words.buffers()
        ends = np.frombuffer(offsets, np.int32)[words.offset + 1 : words.offset + len(words) + 1]
        rare = 1 + len(self.frequent) + np.frombuffer(data, np.uint8)[ends - 1].astype(np.int64)
        return np.where(place.is_valid().to_numpy(zero_copy_only=False), pc.fill_null(place, 0).to_numpy() + 1, rare)


def with_ends(symbols: np.ndarray, text_of: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """One sequence of an end, then the symbols of each text and its end; and for each but the first the symbols before it.

    The end in front of a text counts as a symbol before it, and stands for its beginning.
    """
    tokens = np.bincount(text_of, minlength=texts) + 1
    ends = np.cumsum(tokens)
    sequence = np.full(ends[-1] + 1 if texts else 1, END)
    sequence[np.arange(len(symbols)) + text_of + 1] = symbols
    return sequence, np.arange(1, len(sequence)) - np.repeat(ends - tokens, tokens)


def contexts(sequence: np.ndarray, before: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``before`` with ``depth`` symbols before them, and these symbols as one number, the latest in the lowest bits."""
    places = np.flatnonzero(before >= depth)
    key = np.zeros(len(places), np.int64)
    for back in range(depth, 0, -1):
        key = key << BITS | sequence[places + 1 - back]
    return places, key


def with_contexts(sequence: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Each symbol of the sequence but the first as an entry: the ``DEPTH`` symbols before it and itself, in one number."""
    entries = np.zeros(len(before), np.int64)
    for back in range(DEPTH, 0, -1):
        symbols = np.full(len(before), NONE)
        symbols[back - 1 :] = sequence[: max(0, len(before) + 1 - back)]
        entries = entries << BITS | np.where(before >= back, symbols, NONE)
    return entries << BITS | sequence[1:]


def latest(entries: np.ndarray, symbols: int) -> np.ndarray:
    """The entries cut to their last ``symbols`` symbols."""
    return entries & ((1 << BITS * symbols) - 1)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are among the sorted ones, and where."""
    place = np.minimum(np.searchsorted(sorted_keys, keys), max(0, len(sorted_keys) - 1))
    return (sorted_keys[place] == keys if len(sorted_keys) else np.zeros(len(keys), bool)), place


class SuffixTree:
    """Next-symbol distributions of the contexts kept, each smoothed by that of the context without its first symbol.

    ``levels`` has for each depth the sorted contexts with the weight of the shorter
    context, and the sorted entries (context and next symbol) with their own weight.
    Every context kept has all its suffixes kept.
    """

    def __init__(self, root: np.ndarray, levels: list[tuple[np.ndarray, ...]]):
        self.root, self.levels = root, levels

    def probabilities(self, sequence: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Probability of each symbol of the sequence but the first, from its longest context in the tree."""
        return self.of_entries(with_contexts(sequence, before))

    def of_entries(self, whole: np.ndarray) -> np.ndarray:
        """Probability of the last symbol of each entry after the ``DEPTH`` symbols before it."""
        found = self.root[latest(whole, 1)]
        for depth, (keys, weights, entries, own) in enumerate(self.levels, 1):
            part = latest(whole, depth + 1)
            kept, at = find(keys, part >> BITS)
            places = np.flatnonzero(kept)
            known, entry = find(entries, part[places])
            found[places] *= weights[at[places]]
            found[places[known]] += own[entry[known]]
        return found


def grow_tree(
    root: np.ndarray, counted: list[tuple[np.ndarray, ...]], total: int | None = None, trunk: float = math.inf
) -> SuffixTree:
    """The tree over contexts whose next symbols differ enough from what the shorter context predicts.

    ``counted`` has for each depth contexts with their counts, and entries with theirs, both sorted.
    A context is kept if the gain in log likelihood of its counts over the shorter context exceeds
    half the logarithm of all tokens for each entry, or if a longer context is kept.
    Contexts that occur at least ``trunk`` times are always kept.  ``total`` is the number of
    all tokens, where ``counted`` has only some branches.
    """
    levels, passed = [], []
    total = max(2, int(counted[0][1].sum()) if total is None and counted else total or 0)
    for keys, sizes, entries, counts in counted:
        depth = len(levels) + 1
        _, of = find(keys, entries >> BITS)
        own = (counts - DISCOUNT) / sizes[of]
        weights = 1 - np.bincount(of, own, len(keys))
        # What the shorter context predicts for the same symbols.
        symbols = entries & ((1 << BITS) - 1)
        shorter = root[symbols]
        for level in range(1, depth):
            part = entries & ((1 << BITS * (level + 1)) - 1)
            above, above_weights, above_entries, above_own = levels[level - 1]
            kept, at = find(above, part >> BITS)
            known, entry = find(above_entries, part)
            shorter = np.where(kept, shorter * above_weights[at] if len(above) else shorter, shorter)
            shorter[known] += above_own[entry[known]]
        gain = np.bincount(of, counts * np.log(counts / sizes[of] / shorter), len(keys)).astype(float)
        rest = sizes - np.bincount(of, counts, len(keys))
        expected = np.maximum(1 - np.bincount(of, shorter, len(keys)), 1e-12)
        gain += np.where(rest > 0, rest * np.log(np.maximum(rest, 1) / sizes / expected), 0)
        passed.append((gain > 0.5 * math.log(total) * np.bincount(of, minlength=len(keys))) | (sizes >= trunk))
        levels.append((keys, weights, entries, own))
    for depth in range(len(levels), 0, -1):
        keys, weights, entries, own = levels[depth - 1]
        kept = passed[depth - 1]
        of_kept = find(keys[kept], entries >> BITS)[0]
        levels[depth - 1] = (keys[kept], weights[kept], entries[of_kept], own[of_kept])
        if depth > 1:
            inner, at = find(levels[depth - 2][0], keys[kept] & ((1 << BITS * (depth - 1)) - 1))
            passed[depth - 2][at[inner]] = True
    return SuffixTree(root, levels)


def _in_blocks(docs: DataFrame) -> DataFrame:
    """The documents with A-Z in lower case, in blocks of about ``BLOCK_BYTES`` of text, each with a ``row`` number of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = rows = 0
        for batch in batches:
            text = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
            held = before + np.cumsum(pc.binary_length(text).to_numpy().astype(np.int64))
            block = (TaskContext.get().partitionId() << 32) + held // BLOCK_BYTES
            row = (TaskContext.get().partitionId() << 32) + rows + np.arange(len(text))
            before, rows = int(held[-1]) if len(held) else before, rows + len(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block), pa.array(row), batch.column("doc_id"), batch.column("learn"), text],
                ["block", "row", "doc_id", "learn", "text"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("learn", F.lit(False)).alias("learn"), "text").mapInArrow(
        cut, "block long, row long, doc_id long, learn boolean, text string"
    )


def _block_words(blocks: DataFrame) -> DataFrame:
    """The words of each block, with how often the documents to learn from hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column("block").to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]])) if len(block) else []
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(start, end - start)
                words, text_of = split_words(part.column("text"))
                coded = words.dictionary_encode()
                learned = part.column("learn").to_numpy(zero_copy_only=False)[text_of]
                counts = np.bincount(coded.indices.to_numpy()[learned], minlength=len(coded.dictionary))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), block[start])), coded.dictionary, pa.array(counts, pa.int64())],
                    names=["block", "word", "n"],
                )

    return blocks.select("block", "learn", "text").mapInArrow(count, "block long, word string, n long")


def _count_entries(blocks: DataFrame, symbols: Symbols, depth: int, allowed: np.ndarray | None) -> DataFrame:
    """How often each symbol follows each context of ``depth`` symbols; of longer contexts only the ``allowed`` ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2 * BYTES_AT_ONCE):
            words, text_of = split_words(batch.column("text"))
            sequence, before = with_ends(symbols.of(words), text_of, batch.num_rows)
            places, key = contexts(sequence, before, depth)
            if allowed is not None:
                kept = find(allowed, key)[0]
                places, key = places[kept], key[kept]
            entries, counts = np.unique(key << BITS | sequence[places + 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(entries), pa.array(counts)], names=["entry", "n"])

    return blocks.where("learn").select("text").mapInArrow(count, "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n"))


def _sorted(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A small table of keys and counts as arrays, sorted by key."""
    table = df.toArrow()
    keys, counts = table.column(0).to_numpy(), table.column(1).to_numpy()
    order = np.argsort(keys)
    return keys[order], counts[order]


def _count_trunk(blocks: DataFrame, symbols: Symbols, tokens: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """How often each symbol follows another, and for each depth the contexts of the trunk with all symbols that follow them."""
    counted, allowed = [], None
    root = np.zeros(symbols.count)
    for depth in range(1, DEPTH + 1):
        entries = materialize(_count_entries(blocks, symbols, depth, allowed), "contexts", free_shuffles=True)
        if depth == 1:
            # Every token follows one symbol at least.
            followed = _sorted(entries.groupBy(F.col("entry").bitwiseAND(NONE).alias("symbol")).agg(F.sum("n")))
            root[followed[0]] = followed[1]
        context = F.shiftright("entry", BITS).alias("context")
        frequent = entries.groupBy(context).agg(F.sum("n").alias("size")).where(F.col("size") >= TRUNK_SHARE * tokens)
        sizes = _sorted(frequent)
        of_trunk = _sorted(entries.select("entry", "n", context).join(F.broadcast(frequent), "context").select("entry", "n"))
        counted.append((*sizes, *of_trunk))
        # A frequent context with a frequent next symbol may be a context of the trunk at the next depth.
        allowed = of_trunk[0][of_trunk[1] >= TRUNK_SHARE * tokens]
    return root, counted


def branches(entries: np.ndarray, trunk: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """The shortest context of each entry that is not in the trunk; entries without one are dealt out in turn."""
    branch = np.arange(len(entries))
    undecided = np.ones(len(entries), bool)
    for depth, (keys, *_) in enumerate(trunk, 1):
        context = latest(entries >> BITS, depth)
        undecided &= context >> BITS * (depth - 1) != NONE
        off = undecided & ~find(keys, context)[0]
        branch[off] = context[off]
        undecided &= ~off
    return branch


def with_trunk(entries: np.ndarray, counts: np.ndarray, trunk: list[tuple[np.ndarray, ...]]) -> list[tuple[np.ndarray, ...]]:
    """The counted contexts and entries of the trunk and, from whole ``entries``, those of their branches, for each depth."""
    counted = []
    for depth, (keys, sizes, known, followed) in enumerate(trunk, 1):
        context = latest(entries >> BITS, depth)
        off = (context >> BITS * (depth - 1) != NONE) & ~find(keys, context)[0]
        part, of = np.unique(latest(entries[off], depth + 1), return_inverse=True)
        n = np.bincount(of, counts[off], len(part)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part >> BITS, prepend=-1))
        own_sizes = np.add.reduceat(n, starts) if len(starts) else n
        all_keys, all_entries = np.concatenate([keys, part[starts] >> BITS]), np.concatenate([known, part])
        by_key, by_entry = np.argsort(all_keys, kind="stable"), np.argsort(all_entries, kind="stable")
        counted.append((
            all_keys[by_key], np.concatenate([sizes, own_sizes])[by_key],
            all_entries[by_entry], np.concatenate([followed, n])[by_entry],
        ))
    return counted


def _context_scores(blocks: DataFrame, symbols: Symbols, tokens: int, all_tokens: int) -> DataFrame:
    """For each ``row`` the log probability of its symbols, each after its longest context in the tree over all contexts."""
    root, trunk = _count_trunk(blocks, symbols, tokens)
    root = (root + 0.5) / (root.sum() + 0.5 * symbols.count)
    groups = 1 + max(all_tokens // TOKENS_AT_ONCE, min(TASKS - 1, all_tokens // LEAST_TOKENS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2 * BYTES_AT_ONCE):
            words, text_of = split_words(batch.column("text"))
            sequence, before = with_ends(symbols.of(words), text_of, batch.num_rows)
            entries = with_contexts(sequence, before)
            of = np.repeat(np.arange(batch.num_rows), np.bincount(text_of, minlength=batch.num_rows) + 1)
            learn = batch.column("learn").to_numpy(zero_copy_only=False)[of]
            # Entries to learn from and others apart, for each group of branches.
            part = (mix(branches(entries, trunk).astype(np.uint64)) % np.uint64(groups)).astype(np.int64) * 2 + learn
            order = np.argsort(part, kind="stable")
            part, entries, rows = part[order], entries[order], batch.column("row").to_numpy()[of[order]]
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            pieces = list(zip(cuts[:-1], cuts[1:], strict=True))
            yield pa.RecordBatch.from_arrays([
                pa.array(part[cuts[:-1]] >> 1), pa.array(part[cuts[:-1]] & 1 == 1),
                pa.array([entries[a:b].tobytes() for a, b in pieces], pa.binary()),
                pa.array([rows[a:b].tobytes() for a, b in pieces], pa.binary()),
            ], ["branches", "learn", "entries", "rows"])

    def score(dealt: pa.Table) -> pa.Table:
        pieces = dealt.column("entries").to_pylist()
        learn = np.repeat(dealt.column("learn").to_numpy(), [len(p) // 8 for p in pieces])
        whole, of = np.unique(np.frombuffer(b"".join(pieces), np.int64), return_inverse=True)
        counts = np.bincount(of[learn], minlength=len(whole))
        learned = counts > 0
        tree = grow_tree(root, with_trunk(whole[learned], counts[learned], trunk), tokens, TRUNK_SHARE * tokens)
        likely = np.log10(tree.of_entries(whole))[of]
        rows, at = np.unique(np.frombuffer(b"".join(dealt.column("rows").to_pylist()), np.int64), return_inverse=True)
        return pa.table({"row": rows, "likely": np.bincount(at, likely, len(rows))})

    dealt = blocks.select("row", "learn", "text").mapInArrow(deal, "branches long, learn boolean, entries binary, rows binary")
    return dealt.groupBy("branches").applyInArrow(score, "row long, likely double").groupBy("row").agg(F.sum("likely").alias("likely"))


def score_texts(docs: DataFrame) -> DataFrame:
    """Log probabilities (base 10) of the texts of ``docs`` (``doc_id``, ``text``, ``learn``).

    The model learns from all rows with ``learn`` true and scores every row.
    Tokens are the words between ASCII white space, A-Z in lower case, then one end.
    Returns for each row ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens that
    occur in the texts learned from), ``train_tokens`` (tokens learned from),
    ``base_score`` (each token by its own frequency, half an occurrence added) and
    ``score`` (each token after the longest context that the suffix tree has for it).

    The trunk of the tree and the frequent words are bounded by the shares above, whatever
    the size of the corpus, and go to every task.  The branches and the counts of all words
    grow with the corpus.  They are never in one place: the tokens of a branch meet in one
    task; documents are cut into blocks, and the words of a block meet their counts in a
    join and then the documents of the block.

    A NULL text is empty and is one end; a NULL ``learn`` is false.  Rows may repeat.
    Without anything to learn from, all symbols are equally likely and ``n_known`` is 0.
    """
    spark, path = docs.sparkSession, fresh_folder(docs.sparkSession, "blocks")
    _in_blocks(docs).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    block_words = materialize(_block_words(blocks), "block-words")
    vocabulary = materialize(block_words.groupBy("word").agg(F.sum("n").alias("count")).where("count > 0"), "vocabulary", free_shuffles=True)
    texts = blocks.where("learn").count()
    words, kinds = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, kinds = words + texts, kinds + (texts > 0)
    frequent = vocabulary.where(F.col("count") >= WORD_SHARE * tokens)
    symbols = Symbols(sorted(row.word for row in frequent.select("word").toLocalIterator()))
    rare = vocabulary.where(F.col("count") < WORD_SHARE * tokens)
    held, different = np.zeros(256), np.zeros(256)
    for last, count, words in rare.groupBy(F.expr("right(hex(word), 2)").alias("last")).agg(F.sum("count"), F.count(F.lit(1))).collect():
        held[int(last, 16)], different[int(last, 16)] = count, words
    # Logarithm of what the counts of a word are divided by: those of its symbol.
    shared = np.concatenate([np.full(1 + len(symbols.frequent), np.nan), np.log10(held + 0.5 * (different + 1))])
    everything = math.log10(tokens + 0.5 * (kinds + 1))

    def score(docs: pa.Table, known: pa.Table) -> pa.Table:
        names, counts = known.column("word").combine_chunks(), pc.fill_null(known.column("count"), 0).to_numpy()
        log_counts, symbol_of = np.log10(counts + 0.5), symbols.of(names)
        within = np.where(np.isnan(shared[symbol_of]), 0, log_counts - shared[symbol_of])
        parts = []
        for batch in portions(docs.to_batches(), BYTES_AT_ONCE):
            words, text_of = split_words(batch.column("text"))
            word = pc.index_in(words, names).to_numpy()
            rows = batch.num_rows
            n_tokens = np.bincount(text_of, minlength=rows) + 1
            base = np.bincount(text_of, log_counts[word], rows) + math.log10(texts + 0.5) - everything * n_tokens
            parts.append(pa.table({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"), "learn": batch.column("learn"), "n_tokens": n_tokens,
                "n_known": np.bincount(text_of, counts[word] > 0, rows).astype(np.int64) + (texts > 0),
                "train_tokens": np.full(rows, tokens), "base_score": base, "within": np.bincount(text_of, within[word], rows),
            }))
        return pa.concat_tables(parts)

    looked_up = block_words.select("block", "word").join(vocabulary, "word", "left")
    by_words = materialize(blocks.groupBy("block").cogroup(looked_up.groupBy("block")).applyInArrow(
        score, "row long, doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, within double"
    ), "word-scores", free_shuffles=True)
    all_tokens = by_words.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    return by_words.join(_context_scores(blocks, symbols, tokens, all_tokens), "row").select(
        "doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", (F.col("within") + F.col("likely")).alias("score")
    )
