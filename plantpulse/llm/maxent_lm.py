"""Language model scoring with a hashed maximum-entropy model.

The probability of a token is that of its class in its context times that of
the token within its class.  The class is predicted by a softmax over hashed
features of the words before it: the last word, the last two together, and the
second and third last alone (skips).  Its weights are trained by distributed
gradient updates: every task takes steps over its own texts, and the tasks'
weights are averaged.

Within a class the bits of a token's hash lead down a binary tree, and the same
kinds of context decide at every node which way it goes.  The tree starts from
the smoothed shares of the tokens in the corpus, so that the contexts only learn
what differs from them.  The tree and the number of its weights grow with the
vocabulary; the few, mostly rare, tokens of one leaf get their shares of it.

Texts are read once.  They become chunks of numbered tokens, each chunk with a
dictionary of its own, so that a scoring task holds the counts of its chunk's
words and not those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.common import stored, text_runs, tokens

CLASSES = 16
#: Bits of a token's hash, which its code holds above its class.
HASH_BITS = 20
#: Hashed features of each kind of context that predict classes.
FEATURES = 1 << 12
ROUNDS = 2
RATE = 0.5
#: Most bits of a weight's place in the trees, for each kind of context, and their rate: single words are rare and soon learned by heart.
PLACE_BITS = 19
TREE_RATE = 0.15
#: Tokens of one gradient step.
STEP_TOKENS = 1 << 16
#: Tokens scored at a time; their places in the trees then fit a core's cache.
SCORED_TOKENS = 1 << 13
#: Bytes of text in a chunk.
CHUNK_BYTES = 12_000_000
#: The end of a text; no word is empty.
END = b""


def token_code(word: bytes) -> int:
    """20 bits of hash and 4 bits of class: 0 for the end, shared by words with the same last two bytes otherwise."""
    return (crc32(word) % (1 << HASH_BITS)) * CLASSES + (1 + crc32(word[-2:]) % (CLASSES - 1) if word else 0)


def code_column(word: str) -> Column:
    """``token_code`` of a binary column."""
    group = F.when(F.length(word) > 0, 1 + F.crc32(F.substring(word, -2, 2)) % (CLASSES - 1)).otherwise(0)
    return (F.crc32(word) % (1 << HASH_BITS) * CLASSES + group).cast("int")


def stored_numbers(ids: np.ndarray) -> bytes:
    """``ids`` with all their lowest bytes first, then all second ones and so on: the high bytes, mostly zero, then compress to little."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def read_numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def numbered_tokens(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different tokens, each token's number, and the number of tokens of each text, ends included.

    Frequent tokens have small numbers, which take less room when compressed.
    """
    split = [tokens(t) for t in texts]
    place = {w: i for i, w in enumerate({END}.union(*split))}
    number = place.__getitem__
    flat: list[int] = []
    for found in split:
        flat += map(number, found)
        flat.append(place[END])
    ids = np.array(flat, np.uint32)
    order = np.argsort(-np.bincount(ids), kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    names = list(place)
    return [names[i] for i in order.tolist()], rank[ids], np.array([len(x) + 1 for x in split], np.int64)


def words_before(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each token's context, one row for each kind: the last word, a hash of the last two, the second and the third last."""
    spelled = codes.astype(np.uint32) // CLASSES + 1
    place = np.arange(len(spelled)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    last, second, third = (np.where(place >= n, np.roll(spelled, n), 0).astype(np.uint32) for n in (1, 2, 3))
    return np.stack([last, last * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA6B), second, third])


def contexts(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Feature numbers of each token's context, one row for each kind."""
    last, both, second, third = words_before(codes, lengths)
    return np.stack([x % FEATURES + i * FEATURES for i, x in enumerate((last, both >> 20, second, third))]).astype(np.int64)


def class_odds(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log probabilities of all classes for each column of ``features``; the last row of ``weights`` is the bias."""
    odds = weights[features[0]] + weights[-1]
    for kind in features[1:]:
        odds += weights[kind]
    return odds - np.log(np.exp(odds).sum(1, keepdims=True))


def gradient_steps(weights: np.ndarray, squares: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> None:
    """Adaptive gradient steps over texts, in place."""
    features, goal = contexts(codes, lengths), codes % CLASSES
    for start in range(0, len(goal), STEP_TOKENS):
        part, want = features[:, start : start + STEP_TOKENS], goal[start : start + STEP_TOKENS]
        error = np.exp(class_odds(weights, part))
        error[np.arange(len(want)), want] -= 1
        slope = np.zeros_like(weights)
        slope[-1] = error.sum(0)
        columns = error.T.astype(float, order="C")
        for k, kind in enumerate(part):
            own = kind - k * FEATURES
            slope[k * FEATURES : (k + 1) * FEATURES] = np.stack([np.bincount(own, each, FEATURES) for each in columns], 1)
        squares += slope * slope
        weights -= RATE * slope / np.sqrt(squares + 1)


def tree_leaves(distinct: int) -> int:
    """Leaves of all classes' trees: a power of two, an eighth to a quarter of the ``distinct`` tokens, but 64 to 65,536 a class."""
    return CLASSES << min(max(distinct.bit_length() - 7, 6), 16)


def node_odds(sizes: np.ndarray) -> np.ndarray:
    """Log odds of a one at each node of the trees, from the ``sizes`` of their leaves.

    A node's number is the power of two for its depth plus the part of the code that led to it.
    """
    odds = np.zeros(len(sizes), np.float32)
    while len(sizes) > CLASSES:
        zero, one = sizes.reshape(2, -1)
        odds[len(zero) : 2 * len(zero)] = np.log(one / zero)
        sizes = zero + one
    return odds


def tree_path(codes: np.ndarray, before: np.ndarray, base: np.ndarray, trees: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The places of the weights in use, the log odds of a one and the bits taken, for each depth and token."""
    first = np.uint32(CLASSES) << np.arange((len(base) // CLASSES).bit_length() - 1, dtype=np.uint32)[:, None]
    codes = codes.astype(np.uint32)
    node = first | (codes & (first - np.uint32(1)))
    mixed, shift = node * np.uint32(0x85EBCA6B), np.uint32(33 - trees.shape[1].bit_length())
    odds, places = base.take(node), []
    for each, kind in zip(trees, before):
        place = (((kind * np.uint32(0x9E3779B1)) ^ mixed) * np.uint32(0xC2B2AE35) >> shift).astype(np.intp)
        odds += each.take(place)
        places.append(place)
    return places, odds, codes & first != 0


def tree_logs(codes: np.ndarray, before: np.ndarray, base: np.ndarray, trees: np.ndarray) -> np.ndarray:
    """Log probability of each token's leaf within its class."""
    _, odds, ones = tree_path(codes, before, base, trees)
    return (odds * ones - np.log(1 + np.exp(odds))).sum(0, dtype=float)


def tree_steps(trees: np.ndarray, squares: np.ndarray, base: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> None:
    """Adaptive gradient steps of the trees' weights over texts, in place; fewer weights take shorter steps."""
    before, step = words_before(codes, lengths), trees.shape[1] // 8
    for start in range(0, len(codes), step):
        places, odds, ones = tree_path(codes[start : start + step], before[:, start : start + step], base, trees)
        error = (1 / (1 + np.exp(-odds)) - ones).ravel().astype(float)
        for own, square, place in zip(trees, squares, places):
            slope = np.bincount(place.ravel(), error, len(own)).astype(np.float32)
            square += slope * slope
            own -= TREE_RATE * slope / np.sqrt(square + 1)


def training(texts: DataFrame) -> DataFrame:
    """Codes of the training texts in one partition for each core, since every task hands on a whole set of weights."""
    return texts.where("not held_out").select("codes").coalesce(texts.sparkSession.sparkContext.defaultParallelism)


def train_trees(texts: DataFrame, base: np.ndarray, places: int) -> np.ndarray:
    """Weights of the trees after one pass; a second would learn the training texts by heart.

    Each weight is the average of those that the tasks reach, by how much each of them had to learn it from.
    """
    start, shape = texts.sparkSession.sparkContext.broadcast(base), (4, places)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares = np.zeros((2, *shape), np.float32)
        for batch in batches:
            for a, b in text_runs(batch["codes"], CHUNK_BYTES):
                found = [read_numbers(x.as_py()) for x in batch["codes"][a:b]]
                tree_steps(own, squares, start.value, np.concatenate(found), np.array(list(map(len, found))))
        if squares.any():
            yield pa.RecordBatch.from_arrays([pa.array([np.stack([own * squares, squares]).tobytes()], pa.binary())], ["sums"])

    rows = training(texts).mapInArrow(train, "sums binary").rdd
    total = rows.map(lambda r: np.frombuffer(r["sums"], np.float32)).treeAggregate(np.float32(0), *[lambda a, b: a + b] * 2)
    sums, seen = np.broadcast_to(total, 2 * 4 * places).reshape(2, *shape)
    return np.divide(sums, seen, out=np.zeros(shape, np.float32), where=seen > 0)


def train_round(texts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Average of the weights that the tasks reach over their training texts, by their number of tokens."""
    start = texts.sparkSession.sparkContext.broadcast(weights)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, n = start.value.copy(), np.zeros_like(start.value), 0
        for batch in batches:
            for a, b in text_runs(batch["codes"], CHUNK_BYTES):
                found = [read_numbers(x.as_py()) for x in batch["codes"][a:b]]
                codes = np.concatenate(found)
                gradient_steps(own, squares, codes, np.array(list(map(len, found))))
                n += len(codes)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([own.tobytes()], pa.binary())], ["n", "weights"])

    rows = training(texts).mapInArrow(train, "n long, weights binary").rdd
    sums = rows.map(lambda r: (r["n"], np.frombuffer(r["weights"], np.float32) * np.float32(r["n"])))
    n, total = sums.treeAggregate((0, np.float32(0)), *[lambda a, b: (a[0] + b[0], a[1] + b[1])] * 2)
    return (total / n).reshape(weights.shape).astype(np.float32) if n else weights


def chunks(docs: DataFrame) -> DataFrame:
    """The chunks of ``doc_id``, ``text`` and ``held_out``: rows for their texts and rows for their words.

    A text has ``ids``, its tokens' numbers in the chunk, and, for training, ``codes``; a word
    has its ``number``, ``word`` and ``n``, how often training texts have it.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["chunk", "doc_id", "held_out", "ids", "codes", "number", "word", "n"]
    types = ["long", kind, "boolean", "binary", "binary", "int", "binary", "long"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for a, b in text_runs(batch["text"], CHUNK_BYTES):
                part, at = batch.slice(a, b - a), next(chunk)
                words, ids, lengths = numbered_tokens(part["text"].to_pylist())
                code = np.fromiter(map(token_code, words), np.uint32, len(words))
                codes, cuts = code[ids], np.cumsum(lengths)[:-1]
                train = np.repeat(~np.array(part["held_out"].to_pylist(), bool), lengths)
                n = np.bincount(ids[train], minlength=len(words))
                numbers = pa.array(map(stored_numbers, np.split(ids, cuts)), pa.binary())
                # Only training reads the codes.
                trained = [None if held else stored_numbers(x) for x, held in zip(np.split(codes, cuts), part["held_out"].to_pylist())]
                rows, own = b - a, len(words)
                none = lambda size, *types: [pa.nulls(size, t) for t in types]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at] * rows), part["doc_id"], part["held_out"], numbers, pa.array(trained, pa.binary()), *none(rows, pa.int32(), pa.binary(), pa.int64())], names
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at] * own), *none(own, part["doc_id"].type, pa.bool_(), pa.binary(), pa.binary()), pa.array(np.arange(own, dtype=np.int32)),
                     pa.array(words, pa.binary()), pa.array(n)], names
                )

    return docs.mapInArrow(read, ", ".join(map(" ".join, zip(names, types))))


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Log10 probabilities of all texts under a model learned from those not ``held_out``.

    Returns a row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``
    (with the end), ``n_known``, ``train_tokens``, ``base_score`` (add-one
    unigrams) and ``score`` (the maximum-entropy model).  A null text counts as
    empty and has the end alone; a null ``held_out`` counts as false.  Without
    training texts all tokens are unknown.  Other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    table = stored(chunks(rows), "chunks")
    texts = table.where("word is null").select("chunk", "doc_id", "held_out", "ids", "codes")
    words = table.where("word is not null").select("chunk", "number", "word", "n")
    # A window counts each word and keeps its rows, one a chunk, so that words are shuffled only once.
    same = Window.partitionBy("word")
    first = F.col("chunk") == F.min("chunk").over(same)
    dictionaries = stored(words.select(F.col("chunk").alias("of"), "number", code_column("word").alias("code"), F.sum("n").over(same).alias("n"), first.alias("first")), "dictionaries")
    counts = dictionaries.where("first").select("code", "n")
    n, v = np.zeros((2, CLASSES), np.int64)
    for row in counts.groupBy(F.col("code") % CLASSES).agg(F.sum("n"), F.count_if(F.col("n") > 0)).collect():  # one row per class
        n[row[0]], v[row[0]] = row[1:]
    weights = np.zeros((4 * FEATURES + 1, CLASSES), np.float32)
    weights[-1] = np.log((n + 1) / (n.sum() + CLASSES))  # the classes' shares
    for _ in range(rounds):
        weights = train_round(texts, weights)
    train_tokens, distinct = int(n.sum()), int(v.sum())
    # Unknown words count as one in each leaf, or less where the leaves outnumber a quarter of the vocabulary.
    leaves = tree_leaves(distinct)
    unknown = min(1.0, (distinct + 1) / 4 / leaves)
    sizes = np.full(leaves, unknown)
    leaf = (F.col("code") % leaves).alias("leaf")
    known = counts.where("n > 0").groupBy(leaf).agg(F.sum(F.col("n") + 1).alias("size")).toArrow()
    sizes[known["leaf"].to_numpy()] += known["size"].to_numpy()
    sizes[CLASSES::CLASSES] = 1e-6  # the end is alone in its class
    base = node_odds(sizes)
    trees = train_trees(texts, base, 1 << min(max(distinct.bit_length(), 12), PLACE_BITS))
    model = docs.sparkSession.sparkContext.broadcast((weights, base, trees, np.log10(sizes).astype(np.float32)))

    def score(found: pa.Table, dictionary: pa.Table) -> pa.Table:
        split = [read_numbers(x.as_py()) for x in found["ids"]]
        lengths = np.array(list(map(len, split)))
        entry = np.argsort(dictionary["number"].to_numpy())[np.concatenate(split)]
        seen, codes = (dictionary[c].to_numpy()[entry] for c in ("n", "code"))
        weights, base, trees, log_sizes = model.value
        goal, features, before = codes % CLASSES, contexts(codes, lengths), words_before(codes, lengths)
        odds = np.empty(len(goal))
        for a in range(0, len(goal), SCORED_TOKENS):
            part = slice(a, a + SCORED_TOKENS)
            odds[part] = class_odds(weights, features[:, part])[np.arange(len(goal[part])), goal[part]]
            odds[part] += tree_logs(codes[part], before[:, part], base, trees)
        first = np.cumsum(lengths) - lengths
        total = lambda x: np.add.reduceat(x, first)
        log = np.log10(seen + 1)
        columns = {
            "n_tokens": lengths, "n_known": total((seen > 0).astype(np.int64)), "train_tokens": np.full(len(first), train_tokens),
            "base_score": total(log - np.log10(train_tokens + distinct + 1)),
            "score": total(odds / np.log(10) + np.where(seen > 0, log, np.log10(unknown)) - log_sizes[codes % leaves]),
        }
        return pa.table({"doc_id": found["doc_id"], "held_out": found["held_out"]} | columns)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return texts.drop("codes").groupBy("chunk").cogroup(dictionaries.drop("first").groupBy("of")).applyInArrow(
        score,
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
