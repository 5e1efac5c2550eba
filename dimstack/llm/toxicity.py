"""A convolutional text classifier for toxic texts, trained over all partitions.

Words are hashed to embeddings, filters of several widths run over a text, and
each filter's largest response goes to one output unit. Training uses every
labelled text: in each epoch every partition goes on from the same weights over its
own texts, and the results are averaged. Scoring covers every word of every text. The
decision threshold is calibrated for each language, which is guessed from the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstack.llm.words import slices, texts_of

BUCKETS = 1 << 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 8
TEXTS_PER_PARTITION = 4096
MOST_PARTITIONS = 64
"""Training is dealt to no more partitions than this, so that averaging costs the same however many texts there are."""
SLICES = 16
"""Parts of the embeddings that are averaged on their own."""
START = np.float32(1e-3)
"""Adagrad's sums of squares before the first step."""
BINS = 64
"""Logits are counted in steps of one part in so many to find thresholds."""
LANGUAGE_BUCKETS = 1 << 12
PAD = BUCKETS
"""Stands between texts; its embedding stays zero."""
MARKS_A_PART = 1 << 15
"""Bits in one of Spark's bitmaps."""
MOST_MARKS = 1 << 28
"""Bits that mark the labelled ids. With more labels than that, more texts without one are sorted out only by the join."""


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every row's word buckets with one PAD more than the widest filter reaches, and where each row starts."""
    texts = texts_of(column, fold_case=True)
    gap = max(WIDTHS)
    ids = np.insert((texts.hashes % np.uint64(BUCKETS)).astype(np.int32), np.repeat(texts.words[1:], gap), PAD)
    return ids, texts.words + gap * np.arange(len(texts.words))


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    """By width: (width, DIMENSIONS, FILTERS)."""
    biases: np.ndarray
    output: np.ndarray
    """Weight of each filter's response, then the constant."""
    languages: np.ndarray
    """Log probability of word buckets in each language."""
    thresholds: np.ndarray
    """Logit that parts the classes in each language."""

    def project(self) -> None:
        """Every bucket's share in each filter's response, so that scoring only looks up and adds."""
        self.tables = {w: [self.embeddings @ f[o] for o in range(w)] for w, f in self.filters.items()}

    def responses(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        out, across = [], (offsets[1:, None] - np.arange(1, max(WIDTHS))).ravel()
        for tables in self.tables.values():
            total = tables[0][ids]
            for o, table in enumerate(tables[1:], 1):
                total[:-o] += table[ids[o:]]
            total[across] = -np.inf  # the widest windows from here on reach into the next text
            out.append(np.maximum.reduceat(total, offsets[:-1], axis=0))
        return np.maximum(np.concatenate(out, 1) + self.biases, 0)

    def language(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(self.languages[:, np.where(ids == PAD, LANGUAGE_BUCKETS, ids % LANGUAGE_BUCKETS)],
                               offsets[:-1], axis=1)
        return sums.argmax(0)

    def logits(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Summed text by text, as a matrix product may round otherwise beside other texts."""
        return (self.responses(ids, offsets) * self.output[:-1]).sum(1) + self.output[-1]

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(ids, offsets) - self.thresholds[self.language(ids, offsets)], -500, 500)))


def _layers(dense: np.ndarray) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """Filters by width, biases and output weights as views of one flat array."""
    filters, at = {}, 0
    for w in WIDTHS:
        filters[w] = dense[at : at + w * DIMENSIONS * FILTERS].reshape(w, DIMENSIONS, FILTERS)
        at += filters[w].size
    return filters, dense[at : at + len(WIDTHS) * FILTERS], dense[at + len(WIDTHS) * FILTERS :]


def _first_weights() -> tuple[np.ndarray, np.ndarray]:
    """Random weights: embeddings with Adagrad's sum as last column, and the other layers with their sums as second row."""
    rng = np.random.default_rng(1)
    embeddings = rng.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS + 1)).astype(np.float32)
    embeddings[PAD] = 0
    embeddings[:, -1] = START
    units = len(WIDTHS) * FILTERS
    dense = rng.normal(0, 0.5, (2, sum(WIDTHS) * DIMENSIONS * FILTERS + 2 * units + 1)).astype(np.float32)
    dense[0, -2 * units - 1 : -units - 1] = dense[0, -1] = 0
    dense[1] = START
    return embeddings, dense


def _learn(embeddings: np.ndarray, dense: np.ndarray, ids: list[np.ndarray], labels: np.ndarray, weight: np.ndarray,
           rng: np.random.Generator) -> None:
    """One pass of Adagrad in small batches, in place; only the words of each largest response get a gradient."""
    e, squares = embeddings[:, :-1], embeddings[:, -1]
    filters, biases, output = _layers(dense[0])
    for batch in np.array_split(rng.permutation(len(ids)), max(1, len(ids) // 32)):
        flat = np.concatenate([ids[i] for i in batch])
        starts = np.concatenate([[0], np.cumsum([len(ids[i]) for i in batch])])
        vectors, tops, places = e[flat], [], []
        for w, f in filters.items():
            total = vectors @ f[0]
            for o in range(1, w):
                total[:-o] += vectors[o:] @ f[o]
            place = np.stack([starts[i] + total[starts[i] : starts[i + 1] - max(WIDTHS) + 1].argmax(0)
                              for i in range(len(batch))])
            places.append(place)
            tops.append(np.take_along_axis(total, place, 0))
        hidden = np.maximum(np.concatenate(tops, 1) + biases, 0)
        chance = 1 / (1 + np.exp(-np.clip(hidden @ output[:-1] + output[-1], -30, 30)))
        error = ((chance - labels[batch]) * weight[labels[batch]] / len(batch)).astype(np.float32)
        back = error[:, None] * output[:-1] * (hidden > 0)
        grad = np.zeros_like(dense[0])
        filter_grads, bias_grads, output_grads = _layers(grad)
        bias_grads[:], output_grads[:-1], output_grads[-1] = back.sum(0), hidden.T @ error, error.sum()
        rows, changes = [], []
        for k, (w, f) in enumerate(filters.items()):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            for o in range(w):
                at = flat[places[k] + o]
                filter_grads[w][o] = np.einsum("bfd,bf->df", e[at], own)
                rows.append(at.ravel())
                changes.append((own[:, :, None] * f[o].T[None]).reshape(-1, DIMENSIONS))
        touched, which = np.unique(np.concatenate(rows), return_inverse=True)
        change = np.zeros((len(touched), DIMENSIONS), np.float32)
        np.add.at(change, which, np.concatenate(changes))
        change[touched == PAD] = 0
        squares[touched] += (change**2).mean(1)
        e[touched] -= 0.1 * change / np.sqrt(squares[touched])[:, None]
        dense[1] += grad**2
        dense[0] -= 0.05 * grad / np.sqrt(dense[1])


def _average(parts: pa.Table) -> pa.Table:
    """The mean of each row over the partitions that changed it."""
    places = [np.frombuffer(x, np.int32) for x in parts["places"].to_pylist()]
    rows = np.unique(np.concatenate(places))
    values = [np.frombuffer(x, np.float32).reshape(len(at), -1) for at, x in zip(places, parts["weights"].to_pylist())]
    total, times = np.zeros((len(rows), values[0].shape[1]), np.float32), np.zeros((len(rows), 1), np.float32)
    for at, x in zip(places, values):
        to = np.searchsorted(rows, at)
        total[to] += x
        times[to] += 1
    return pa.table({"slice": parts["slice"][:1], "places": pa.array([rows.tobytes()]),
                     "weights": pa.array([(total / times).tobytes()])})


def _epoch(rows: DataFrame, embeddings: np.ndarray, dense: np.ndarray, weight: np.ndarray, epoch: int) -> None:
    """Every partition learns from its texts; the averaged weights replace the given ones in place."""
    shared = rows.sparkSession.sparkContext.broadcast((embeddings, dense))

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e, d = (x.copy() for x in shared.value)
        rng, some = np.random.default_rng(epoch), False
        for b in batches:
            if b.num_rows:
                _learn(e, d, _lists(b["words"]), b["toxic"].to_numpy(), weight, rng)
                some = True
        if some:
            changed = np.flatnonzero(e[:, -1] != shared.value[0][:, -1]).astype(np.int32)
            parts = [(i, x, e[x]) for i in range(SLICES) if len(x := changed[changed % SLICES == i])]
            parts.append((SLICES, np.arange(d.size, dtype=np.int32), d))
            for i, places, values in parts:
                yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "places": [places.tobytes()],
                                                  "weights": [values.tobytes()]})

    schema = "slice int, places binary, weights binary"
    for part in rows.mapInArrow(learnt, schema).groupBy("slice").applyInArrow(_average, schema).toArrow().to_pylist():
        places, values = np.frombuffer(part["places"], np.int32), np.frombuffer(part["weights"], np.float32)
        if part["slice"] == SLICES:
            dense[:] = values.reshape(dense.shape)
        else:
            embeddings[places] = values.reshape(len(places), -1)
    shared.destroy()


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def _marks(ids: DataFrame, size: int) -> np.ndarray:
    """A bit for each of ``size`` places, set where the hash of an id falls."""
    place = _place("id", size)
    found = (ids.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow())
    marks = np.zeros((size // MARKS_A_PART + 1, MARKS_A_PART // 8), np.uint8)
    for part, bits in zip(found["part"].to_pylist(), found["bits"].to_pylist()):
        marks[part - 1] = np.frombuffer(bits, np.uint8)  # parts count from 1
    return marks.ravel()


def _place(id_col: str, size: int) -> Column:
    """1 to ``size``, by a hash of the id."""
    return F.pmod(F.xxhash64(id_col), F.lit(size)) + 1


def train_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> ToxicityModel:
    """Fit a model on all labelled rows where ``learn`` holds.

    ``labels`` has the id column and ``toxic``; rows with a null in either are left
    out. By a hash of the id, four fifths of the texts fit the network and the other
    fifth sets the thresholds.
    """
    usable = labels.where(learn & F.col(id_col).isNotNull() & F.col("toxic").isin(0, 1)).select(
        F.col(id_col).cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    held = F.pmod(F.xxhash64("id"), F.lit(5)) == 0

    found = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    count = sum(found.values())
    weight = np.array([0.5 * count / max(1, found.get(x, 0)) for x in (0, 1)])
    partitions = min(MOST_PARTITIONS, 1 + count // TEXTS_PER_PARTITION)
    size = min(MOST_MARKS, MARKS_A_PART * (1 + 16 * count // MARKS_A_PART))
    marks = docs.sparkSession.sparkContext.broadcast(_marks(usable, size))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            place = b["place"].to_numpy() - 1
            b = b.filter(pa.array(marks.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0))
            for part in slices(b):
                ids, offsets = _ids(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["lang"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)], ["id", "lang", "words"])

    texts = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"),
                         F.col(text_col).alias("text"))
             .withColumn("place", _place("id", size)).mapInArrow(hashed, "id long, lang string, words array<int>"))
    # The labels travel with the texts, as a join would shuffle the texts once more to deal them to other partitions.
    rows = (texts.unionByName(usable, allowMissingColumns=True).repartition(partitions, "id")
            .withColumn("toxic", F.collect_list("toxic").over(Window.partitionBy("id"))).where("words is not null")
            .select("id", F.explode("toxic").alias("toxic"), "lang", held.alias("held"), "words")
            .sortWithinPartitions("id").persist(StorageLevel.DISK_ONLY))
    try:
        embeddings, dense = _first_weights()
        for epoch in range(EPOCHS if count else 0):
            _epoch(rows.where(~F.col("held")).select("toxic", "words"), embeddings, dense, weight, epoch)
        embeddings[embeddings[:, -1] == START] = 0  # words that never made a difference
        names, languages = _language_model(rows)
        model = ToxicityModel(np.ascontiguousarray(embeddings[:, :-1]), *_layers(dense[0]), languages, np.zeros(len(names)))
        model.embeddings[PAD] = 0
        model.project()
        if count:
            _set_thresholds(model, rows.where("held").select("toxic", "words"))
    finally:
        rows.unpersist()
        marks.destroy()
    return model


def _language_model(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of the texts, and the log probability of word buckets in each."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            langs = b["lang"].dictionary_encode()
            which = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(b["words"].offsets.to_numpy()))
            words = b["words"].flatten().to_numpy()
            keys, times = np.unique((which * LANGUAGE_BUCKETS + words % LANGUAGE_BUCKETS)[words != PAD].astype(np.int64),
                                    return_counts=True)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(keys // LANGUAGE_BUCKETS)),
                                              pa.array(keys % LANGUAGE_BUCKETS, pa.int32()), pa.array(times, pa.int64())],
                                             ["lang", "bucket", "n"])

    found = (rows.where("lang <> ''").select("lang", "words").mapInArrow(counted, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(found["lang"].to_pylist())) or [""]
    counts = np.full((len(names), LANGUAGE_BUCKETS + 1), 0.1)
    place = {x: i for i, x in enumerate(names)}
    counts[[place[x] for x in found["lang"].to_pylist()], found["bucket"].to_numpy()] += found["n"].to_numpy()
    languages = np.log(counts / counts.sum(1, keepdims=True))
    languages[:, LANGUAGE_BUCKETS] = 0
    return names, languages


def _set_thresholds(model: ToxicityModel, rows: DataFrame) -> None:
    """Thresholds from texts that the network was not fitted on; a language with few of either class gets the common one."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, 256):
                ids = _lists(b["words"])[start : start + 256]
                flat, offsets = np.concatenate(ids), np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                logits = shared.value.logits(flat, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shared.value.language(flat, offsets), pa.int32()),
                     pa.array(np.rint(np.clip(logits, -500, 500) * BINS).astype(np.int32)), b["toxic"][start : start + 256]],
                    ["language", "bin", "toxic"])

    found = (rows.mapInArrow(counted, "language int, bin int, toxic int").groupBy("language", "bin")
             .agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).toArrow())
    language, bins, clean, toxic = (found[c].to_numpy() for c in ("language", "bin", "clean", "toxic"))
    model.thresholds[:] = best_threshold(bins / BINS, clean, toxic)
    for i in range(len(model.thresholds)):
        own = language == i
        if toxic[own].sum() >= 10 and clean[own].sum() >= 10:
            model.thresholds[i] = best_threshold(bins[own] / BINS, clean[own], toxic[own])
    shared.destroy()


def best_threshold(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap between two logits that parts the classes with the highest mean of both hit rates.

    ``clean`` and ``toxic`` count the texts of each class at each logit.
    """
    if not clean.sum() or not toxic.sum():
        return 0.0
    values, which = np.unique(logits, return_inverse=True)
    below = [np.concatenate([[0], np.cumsum(np.bincount(which, x))]) / x.sum() for x in (clean, toxic)]
    rates = below[0] + 1 - below[1]
    best = np.flatnonzero(rates >= rates.max() - 1e-12)
    edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    return float(edges[best[len(best) // 2]])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` of every row; ``predicted`` is 1 from a score of 0.5 on.

    A null or empty text is scored like one without any known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b)):
            score = shared.value.score(*_ids(part["text"])).astype(np.float64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(scores, "doc_id long, score double, predicted int"))
