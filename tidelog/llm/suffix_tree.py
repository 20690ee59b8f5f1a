"""Language-model scores from a probabilistic suffix tree over words.

The tree predicts the next word from the longest known context: the one to four words
before it, however frequent they are.  Most contexts tell nothing that a shorter one doesn't, so a context
becomes a state only if its next words diverge from what its parent predicts: if, with each of
its training tokens left out in turn, it would have predicted them better.  The
distribution of a state mixes its own counts with its parent's distribution; at the root are
single words, with some probability kept for unknown ones.

The tree grows with the corpus and is never in one place.  It is grown by one word at a time.  Blocks
of documents ask the corpus how often their word sequences occur, each once, and send what their
tokens gain from each context; where these sums meet, it is decided which contexts are states.  So a context that half of the
corpus shares is one entry per block.  A context seen only once can't gain anything, and
no block asks what follows it.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.blocks import answer_blocks, finish, from_planes, planes, questions, rising
from tidelog.llm.tables import read_table
from tidelog.llm.words import find_words, mix, slices


@dataclass(frozen=True)
class Rules:
    prior: float = 1.0  # the parent's distribution counts for this times the root of a state's tokens, as different next words grow about so
    least_gain: float = 2.0  # natural logarithm of the likelihood ratio from which a context is a state
    longest: int = 4  # words of the longest contexts


PRODUCTION = Rules()

END, START = (np.uint64(x) for x in (0x5851F42D4C957F2D, 0x14057B7EF767814F))
BLOCK_BYTES = 8 << 20
_GAIN_STEPS = 256  # for a unit of the logarithm, in the gains that blocks send
_SPARE_BITS = 16  # of a hash beyond those that number all tokens: one sequence in 65,000 shares its hash, in a corpus of any size

Questions = Generator[tuple[np.ndarray, Callable[[], np.ndarray], int], np.ndarray, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Corpus:
    """What the training tokens have in all: how many, how many different, and the discount of the root."""

    tokens: int
    different: int
    discount: float

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of words with these counts; all unknown words are one symbol."""
        if not self.tokens:
            return np.zeros(len(counts))
        return np.log10(np.where(counts > 0, counts - self.discount, self.discount * self.different) / self.tokens)


def tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and one end, and where each text begins among them."""
    words = find_words(texts, lower=True)
    return np.insert(words.hash, words.first[1:], END), words.first + np.arange(len(words.first))


def starting(token: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same with one start before each text, which is a context like any word."""
    return np.insert(token, first[:-1], START), first + np.arange(len(first))


def survey(docs: DataFrame, text_col: str, training: Column) -> Corpus:
    """Count the training tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                word, n = np.unique(tokens(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    each = docs.where(training).select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long")
    counts = each.groupBy("word").agg(F.sum("n").alias("n"))
    n, different, once, twice = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = once / (once + 2 * twice) if once else 0.5
    return Corpus(n or 0, different, min(0.9, max(0.1, discount)))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in rising order, and which of them each key is."""
    order, which = rising(keys), np.empty(len(keys), np.int64)
    keys = keys[order]
    begins = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=begins[1:])
    which[order] = np.cumsum(begins) - 1
    return keys[begins], which


def contexts(reply: np.ndarray) -> np.ndarray:
    """Which sequences are asked about as contexts, from the replies to their counts: those seen twice or more."""
    return reply >> np.uint64(1) >= 2


def grow(word: np.ndarray, code: np.ndarray, first: np.ndarray, learn: np.ndarray, corpus: Corpus, rules: Rules) -> Questions:
    """Yield the questions of some texts, one after another, as :func:`answer` takes them, and get the replies.

    ``word`` are the hashes of the different tokens, in rising order, ``code`` tells which of them each token is, and ``learn`` which are training tokens.
    Values are computed when they are called for.  The third part of a question is how many of its keys are new.  The others, behind them, are the contexts
    whose gains are told: the :func:`contexts` among the new keys of the question before last.
    In the end the training count of each token and its log10 probability in the longest state are returned.
    """
    token, begins = word[code], np.zeros(len(code) + 1, bool)
    begins[first] = True

    def count(which: np.ndarray, at: np.ndarray | slice, n: int) -> np.ndarray:
        return np.bincount(which, learn[at], n).astype(np.uint64) << np.uint64(2) | (np.bincount(which, ~learn[at], n) > 0).astype(np.uint64) << np.uint64(1)

    # ``keys`` are the different sequences of one length, ``which`` is the one that ends at each of the tokens ``to``, ``seen`` its training count.  Where it isn't
    # ``shared``, no other text has it that learns or could learn from it, and longer sequences with the same end have the same count.
    keys, which, to = word, code, np.arange(len(code))
    reply = yield keys, lambda: count(code, slice(None), len(word)), len(word)
    found, often = reply >> np.uint64(1), contexts(reply)
    seen, shared = found[code].astype(np.float64), (reply & np.uint64(1)).astype(bool)[code]
    words = seen.copy()
    chance = (10 ** corpus.root(found.astype(np.float64)))[code]
    gains, settle = (keys[:0], lambda: keys[:0]), lambda states: None
    for length in range(1, rules.longest + 1):
        goes_on = often[which] & ~begins[to + 1]
        at, context = to[goes_on] + 1, which[goes_on]
        asks = shared[at]
        to = at[asks]
        longer, which = distinct(mix(keys[context[asks]] + token[to] * np.uint64(2 * length + 1)))
        reply = yield np.concatenate([longer, gains[0]]), lambda: np.concatenate([count(which, to, len(longer)), gains[1]()]), len(longer)
        settle(reply[len(longer) :])

        size, parent, reply = found[context].astype(np.float64), chance[at], reply[: len(longer)]
        seen[to], shared[to] = (reply >> np.uint64(1))[which], (reply & np.uint64(1)).astype(bool)[which]
        weight, own = rules.prior * np.sqrt(size), seen[at]

        def gain(at=at, context=context, often=often, size=size, parent=parent, weight=weight, own=own) -> np.ndarray:
            left_out = (np.maximum(own - 1, 0) + weight * parent) / (size - 1 + weight)
            steps = np.round(np.bincount(context, learn[at] * np.log(left_out / parent), len(often))[often] * _GAIN_STEPS).astype(np.int64)
            return (np.abs(steps) << 2 | (steps < 0) << 1 | 1).astype(np.uint64)

        def settle(states: np.ndarray, at=at, context=context, often=often, size=size, parent=parent, weight=weight, own=own) -> None:
            is_state = np.zeros(len(often), bool)
            is_state[often] = states > 0
            chance[at] = np.where(is_state[context], (own + weight * parent) / (size + weight), parent)

        gains = keys[often], gain
        keys, found, often = longer, reply >> np.uint64(1), contexts(reply)
    settle((yield *gains, 0))
    return words, np.log10(chance)


def answer(keys: np.ndarray, values: np.ndarray, rules: Rules) -> np.ndarray:
    """Add up what all blocks say of a key.  The reply is whether a context is a state; or the training count of a sequence, and in the last bit whether texts share it.

    The last bit of a value tells gains from counts.  The one before is a gain's sign, or says that texts have the sequence that aren't learned from.
    """
    if not len(keys):
        return keys
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    is_gain, second = (values & np.uint64(1)).astype(bool), (values & np.uint64(2)).astype(bool)
    amount = (values >> np.uint64(2)).astype(np.int64)
    total = np.add.reduceat(np.where(is_gain & second, -amount, amount), begins)
    others = np.add.reduceat(second.astype(np.int64), begins)
    count = np.maximum(total, 0) << 1 | (total > 0) & (total + others > 1)
    reply = np.where(is_gain[begins], total >= rules.least_gain * _GAIN_STEPS, count)
    return np.repeat(reply, np.diff(np.append(begins, len(keys)))).astype(np.uint64)


def replay(growing: Questions, found: np.ndarray, answered: int) -> tuple:
    """The first question after those ``answered``, whose replies are ``found``; or what is returned after the last."""
    (keys, values, new), at = next(growing), 0
    try:
        for _ in range(answered):
            to = at + len(keys)
            (keys, values, new), at = growing.send(found[at:to]), to
    except StopIteration as end:
        return end.value
    return keys, values(), new


def packed(docs: DataFrame, id_col: str, text_col: str, training: Column) -> DataFrame:
    """Blocks of consecutive documents, each in one row: their ids and sizes, the different tokens, and which of these each token is.

    So texts are read only once, and take little room between the questions.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 12
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                token, first = starting(*tokens(part.column("text")))
                word, code, n = np.unique(token, return_inverse=True, return_counts=True)
                order = np.argsort(-n, kind="stable")  # small numbers for frequent words compress well
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                sink = pa.BufferOutputStream()
                rows = pa.table({"id": part.column("id"), "training": part.column("training"), "n": pa.array(np.diff(first))})
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_table(rows)
                row = {"rank": pa.array([0]), "text": pa.array([planes(rank[code])], pa.binary()), "words": pa.array([planes(word[order])], pa.binary())}
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), **row, "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
                block += 1

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, "block int, rank long, text binary, words binary, docs binary")


def unpacked(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and sizes of a block's documents; the different tokens in rising order, and which each token is; and where documents begin."""
    docs = pa.ipc.open_stream(block.column("docs")[0].as_buffer()).read_all()
    word = from_planes(block.column("words")[0])
    order = np.argsort(word)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return docs, word[order], rank[from_planes(block.column("text")[0]).astype(np.int64)], np.concatenate([[0], np.cumsum(docs.column("n").to_numpy())])


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", rules: Rules = PRODUCTION) -> DataFrame:
    """One row per document: id, whether it was in the training text, token counts, the single-word score and the tree's score.

    Scores are log10 probabilities of the whole text with its end.  ``training`` says which rows to learn from.  Ids are whole numbers or null; a null
    text is scored as empty; repeated rows are learned from and scored as often as they come.
    """
    corpus = survey(docs, text_col, training)
    n = max(1, -(-(docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // BLOCK_BYTES))
    blocks = packed(docs, id_col, text_col, training).repartition(n, "block")

    def read(block: pa.Table) -> tuple[pa.Table, np.ndarray, Questions]:
        table, word, code, first = unpacked(block)
        return table, first, grow(word, code, first, np.repeat(table.column("training").to_numpy(), np.diff(first)), corpus, rules)

    def score(block: pa.Table, found: np.ndarray) -> pa.Table:
        table, first, growing = read(block)
        counts, chance = replay(growing, found, rules.longest + 2)
        base = np.log10((counts + 0.5) / (corpus.tokens + 0.5 * (corpus.different + 1)))

        def total(x: np.ndarray) -> np.ndarray:
            x[first[:-1]] = 0  # the start isn't a token of the text
            return np.add.reduceat(x, first[:-1])

        columns = [np.diff(first) - 1, total((counts > 0).astype(np.int64)), np.full(len(first) - 1, corpus.tokens), total(base), total(chance)]
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([table.column("id"), table.column("training"), *(pa.array(c) for c in columns)], [id_col, "training", *names])

    bits, found, asked = min(64, corpus.tokens.bit_length() + _SPARE_BITS), None, []
    for step in range(rules.longest + 2):
        ask = lambda block, known=np.zeros(0, np.uint64), step=step: replay(read(block)[2], known, step)
        asked.append(questions(blocks, n, ask, found, bits if step else 64))
        replies = answer_blocks(asked[step], n, lambda k, v: answer(k, v, rules), asked[step - 2] if step >= 2 else None, contexts).repartition(n, "block")
        found = replies if found is None else found.unionAll(replies.withColumn("part", F.col("part") + 2 * step * n))
    kind = docs.schema[id_col].dataType.simpleString()
    return finish(blocks, found, score, f"`{id_col}` {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document, learned from four fifths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    scores = score_documents(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
