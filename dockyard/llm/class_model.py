"""Score texts with a Brown class-based n-gram model.

The most frequent words are put into classes by exchange clustering: a word moves
to the class that makes the training text most likely, until no move helps. Every
other word that occurs often enough to judge joins the class that fits the classes
around it best. Only words seen less often are classed by their form. The
probability of a word is that of its class after the class before it, times that
of the word within its class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.llm.quality import held_out
from dockyard.llm.slabs import LOWER, NOT_SPACE, slabs, span_hashes, word_spans
from dockyard.session import write_and_read

#: Words that occur this often get a learned class.
LEARNED_COUNT = 20
#: So many of them, the most frequent, are clustered by exchange; the others join the classes found.
EXCHANGED = 1000
#: Counts of words with at least this share, and of all with a learned class, travel to every task.
COMMON_SHARE = 1e-6
#: Counts of neighbours that a task holds before it passes them on.
HELD = 4_000_000
FORMS = 12
END = np.uint64(0)


@dataclass
class ClassModel:
    """Counts of common words and the classes of all words.

    ``hashes`` is sorted; ``counts`` and ``label`` go with it. Labels below
    ``FORMS`` are word forms, the next is the end of a text, later ones are
    words with a learned class. ``group`` maps labels to classes. ``moves`` holds
    log10 probabilities of a class after a class, ``within`` those of such a
    word in its class; ``room`` is the number of tokens and words of each form.
    """

    hashes: np.ndarray
    counts: np.ndarray
    label: np.ndarray
    group: np.ndarray | None = None
    moves: np.ndarray | None = None
    within: np.ndarray | None = None
    room: np.ndarray | None = None


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, each word's form, and where texts begin."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    hashes = np.maximum(span_hashes(data, starts, ends), np.uint64(1))
    wide = np.concatenate([[0], np.cumsum(data >= 128)])
    letters = ends - starts
    last = data[ends - 1]
    form = (np.digitize(letters, [4, 8]) * 4 + ((last < 48) | ((last > 57) & (last < 97))) * 2 + (wide[ends] > wide[starts]))
    at = first[1:]
    return np.insert(hashes, at, END), np.insert(form, at, FORMS), first + np.arange(len(first))


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in slabs(batches, "text", 4 << 20):
        hashes, form, _ = tokens(data, offsets)
        found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(form[first].astype(np.int32)), pa.array(counts)],
                                         ["word", "form", "n"])


def _labels(model: ClassModel, hashes: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label of every token, and its place among the common words or -1."""
    at = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1)
    at = np.where(model.hashes[at] == hashes, at, -1)
    return np.where(at >= 0, np.maximum(model.label[at], form), form), at


def _pair_counts(model, size: int):
    """Per task: how often each label follows each other one; texts begin after an end."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, data, offsets in slabs(batches, "text", 4 << 20):
            hashes, form, _ = tokens(data, offsets)
            label, _ = _labels(model.value, hashes, form)
            code = np.concatenate([[FORMS], label[:-1]]) * size + label
            own, n = np.unique(code, return_counts=True)
            joined, at = np.unique(np.concatenate([pairs, own]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(joined)).astype(np.int64)
            pairs = joined
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return run


def _neighbours(shared, width: int):
    """Per task: how often each class stands before (``side`` below ``width``) and after each word still without one."""

    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        codes, n = np.unique(np.concatenate(held), return_counts=True)
        place, side = np.divmod(codes, 2 * width)
        return pa.RecordBatch.from_arrays([pa.array(place), pa.array(side.astype(np.int32)), pa.array(n.astype(np.int64))], ["place", "side", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, waiting = shared.value
        held: list[np.ndarray] = []
        for _, data, offsets in slabs(batches, "text", 4 << 20):
            hashes, form, _ = tokens(data, offsets)
            label, at = _labels(model, hashes, form)
            group = model.group[label]
            # Every text ends with an end, so the first word of all finds one before it as well.
            here = np.flatnonzero((at >= 0) & waiting[at])
            held += [at[here] * 2 * width + group[here - 1], at[here] * 2 * width + width + group[here + 1]]
            if sum(map(len, held)) >= HELD:
                yield rows(held)
                held = []
        if held:
            yield rows(held)

    return run


def _best_classes(moves: np.ndarray, sizes: np.ndarray):
    """The learned class that makes a word and its neighbours most likely; ``sizes`` counts the tokens of each."""
    width, first = len(moves), len(moves) - len(sizes)
    weights = np.concatenate([moves[:, first:], moves[first:].T])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [x for x in batches if x.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        places, row = np.unique(table.column("place").to_numpy(), return_inverse=True)
        for at in range(0, len(places), 1 << 16):
            own = (row >= at) & (row < at + (1 << 16))
            amount = min(1 << 16, len(places) - at)
            around = np.bincount((row[own] - at) * 2 * width + table.column("side").to_numpy()[own], table.column("n").to_numpy()[own],
                                 amount * 2 * width).reshape(amount, 2 * width)
            n = around[:, :width].sum(axis=1, keepdims=True)
            best = first + (around @ weights - n * np.log10(sizes + n)).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(places[at:at + amount]), pa.array(best.astype(np.int32))], ["place", "class"])

    return run


def _gain(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange(left: np.ndarray, right: np.ndarray, n: np.ndarray, size: int, fixed: int, classes: int, sweeps: int = 12) -> np.ndarray:
    """Classes of labels from the counts of label pairs (``left``, ``right``, ``n``).

    The first ``fixed`` labels keep a class of their own. Each other label in
    turn is taken out of its class and put where the likelihood of all pairs is
    largest; this ends when a sweep moves nothing.
    """
    group = np.concatenate([np.arange(fixed), fixed + np.arange(size - fixed) % classes])
    total = fixed + classes
    table = np.bincount(group[left] * total + group[right], n, total * total).reshape(total, total)
    by_left, by_right = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    left_at, right_at = np.searchsorted(left[by_left], np.arange(size + 1)), np.searchsorted(right[by_right], np.arange(size + 1))
    open_ = np.arange(fixed, total)
    for _ in range(sweeps):
        moved = 0
        for word in range(fixed, size):
            after, before = by_left[left_at[word]:left_at[word + 1]], by_right[right_at[word]:right_at[word + 1]]
            itself = n[after][right[after] == word].sum()
            after, before = after[right[after] != word], before[left[before] != word]
            out = np.bincount(group[right[after]], n[after], total)
            into = np.bincount(group[left[before]], n[before], total)
            old = group[word]
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= itself
            rows, columns = table[open_], table[:, open_].T
            here = np.arange(classes)
            value = (_gain(rows + out) - _gain(rows)).sum(axis=1) + (_gain(columns + into) - _gain(columns)).sum(axis=1)
            # The pair of the class with itself gets all of it at once.
            own = table[open_, open_]
            value += (_gain(own + out[open_] + into[open_] + itself) + _gain(own)
                      - _gain(rows[here, open_] + out[open_]) - _gain(columns[here, open_] + into[open_]))
            value -= _gain(rows.sum(axis=1) + out.sum() + itself) - _gain(rows.sum(axis=1))
            value -= _gain(columns.sum(axis=1) + into.sum() + itself) - _gain(columns.sum(axis=1))
            new = int(open_[value.argmax()])
            group[word] = new
            table[new] += out
            table[:, new] += into
            table[new, new] += itself
            moved += new != old
        if not moved:
            break
    return group


def _common_count(total: int) -> float:
    """How often a word occurs at least whose count travels to every task."""
    return max(1.0, min(total * COMMON_SHARE, LEARNED_COUNT))


def _class_pairs(texts: DataFrame, model: ClassModel, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels that follow each other in the texts: left, right and how often."""
    pairs = (texts.mapInArrow(_pair_counts(texts.sparkSession.sparkContext.broadcast(model), size), "pair bigint, n bigint")
             .groupBy("pair").agg(F.sum("n").alias("n")).toPandas().sort_values("pair"))
    return *np.divmod(pairs["pair"].to_numpy(np.int64), size), pairs["n"].to_numpy(np.float64)


def _moves(left: np.ndarray, right: np.ndarray, n: np.ndarray, width: int) -> np.ndarray:
    table = np.bincount(left * width + right, n, width * width).reshape(width, width)
    # Half a count for every class after every class, so nothing is impossible.
    return np.log10((table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * width))


def _fit(words: DataFrame, texts: DataFrame, total: int, classes: int) -> ClassModel:
    """Find the classes of all words that occur often enough and estimate all class probabilities."""
    # The end of a text is always common, however few texts there are.
    common = words.filter((F.col("n") >= _common_count(total)) | (F.col("form") == FORMS)).toPandas() if total else words.limit(0).toPandas()
    hashes = np.append(common["word"].to_numpy(np.int64).view(np.uint64), np.uint64(2**64 - 1))
    order = np.argsort(hashes, kind="stable")
    counts = np.append(common["n"].to_numpy(np.int64), 0)[order]
    form = np.append(common["form"].to_numpy(np.int64), 0)[order]
    often = (counts >= LEARNED_COUNT) & (form < FORMS)
    learned = np.flatnonzero(often)
    learned = learned[np.argsort(-counts[learned], kind="stable")]
    label = form.copy()
    label[learned[:EXCHANGED]] = FORMS + 1 + np.arange(len(learned[:EXCHANGED]))
    model = ClassModel(hashes[order], counts, label)
    first, width, size = FORMS + 1, FORMS + 1 + classes, FORMS + 1 + len(learned[:EXCHANGED])
    left, right, n = _class_pairs(texts, model, size)
    model.group = exchange(left, right, n, size, first, classes)
    model.moves = _moves(model.group[left], model.group[right], n, width)
    rest = learned[EXCHANGED:]
    if len(rest):
        waiting = np.zeros(len(label), dtype=bool)
        waiting[rest] = True
        sizes = np.bincount(model.group[first:] - first, counts[learned[:EXCHANGED]], classes)
        found = (texts.mapInArrow(_neighbours(texts.sparkSession.sparkContext.broadcast((model, waiting)), width), "place bigint, side int, n bigint")
                 .repartition("place").mapInArrow(_best_classes(model.moves, sizes), "place bigint, class int").toPandas())
        joined = np.zeros(len(label), dtype=np.int64)
        joined[found["place"].to_numpy()] = found["class"].to_numpy()
        model.group = np.concatenate([model.group, joined[rest]])
        label = label.copy()
        label[rest] = size + np.arange(len(rest))
        model.moves = _moves(*_class_pairs(texts, ClassModel(model.hashes, counts, model.group[label]), width), width)
        model.label = label
    single = np.zeros(len(model.group))
    single[label[often]] = counts[often]
    model.within = np.log10(np.maximum(single, 1) / np.maximum(np.bincount(model.group, single, width)[model.group], 1))
    seldom = words.groupBy("form").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    room = np.ones(FORMS)
    for row in seldom:
        if row["form"] < FORMS:
            inside = often & (form == row["form"])
            room[row["form"]] = row["n"] + row["words"] - counts[inside].sum() - inside.sum() + 1
    model.room = np.log10(room)
    return model


SCORED = ("tokens bigint, known bigint, base double, score double, words array<bigint>, times array<bigint>")


def _score(model, columns: list[str]):
    """Everything about a text but the counts of its seldom words, which are listed for looking up."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        done = TaskContext.get().partitionId() << 40
        for rows, data, offsets in slabs(batches, "text"):
            hashes, form, first = tokens(data, offsets)
            label, at = _labels(known, hashes, form)
            group = known.group[label]
            text = np.repeat(np.arange(rows.num_rows), np.diff(first))
            before = np.concatenate([[FORMS], group[:-1]])
            here = at >= 0
            seen = np.log10(known.counts[at] + 1.0) * here
            by_form = label < FORMS
            score = known.moves[before, group] + np.where(by_form, seen - known.room[np.minimum(label, FORMS - 1)], known.within[label])
            rare = np.flatnonzero(~here & (hashes != END))
            # Seldom words of one text, each with how often it occurs.
            order = rare[np.lexsort((hashes[rare], text[rare]))]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
            starts = np.flatnonzero(new)
            places = np.searchsorted(text[order][starts], np.arange(rows.num_rows + 1)).astype(np.int32)
            numbers = done + np.arange(rows.num_rows)
            done += rows.num_rows
            sums = [np.bincount(text, x, rows.num_rows) for x in (here & (known.counts[at] > 0), seen, score)]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in columns), pa.array(numbers), pa.array(np.diff(first)), pa.array(sums[0].astype(np.int64)),
                 pa.array(sums[1]), pa.array(sums[2]),
                 pa.ListArray.from_arrays(places, hashes[order][starts].view(np.int64)),
                 pa.ListArray.from_arrays(places, np.diff(np.append(starts, len(order))))],
                [*columns, "row", *(x.split()[0] for x in SCORED.split(", "))])

    return run


def score_by_classes(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", classes: int = 48) -> DataFrame:
    """Log10 probabilities of all texts, learned from those that ``training`` selects.

    A text's tokens are its words (split at ASCII white space, A-Z lower-cased)
    and one end. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (single words with one
    added to every count), ``score`` (the class model) and ``perplexity`` per
    token by the class model.

    Word counts cover all training texts and stay distributed; only words that
    occur ``LEARNED_COUNT`` times or more, and have a learned class, go to every
    task of a large corpus, with some 30 bytes each. Null and empty texts have one token, the end. Rows
    that repeat an id are scored one by one. Without training texts all words
    are unknown; an empty table gives an empty result.
    """
    texts = docs.filter(F.coalesce(training, F.lit(False))).select(F.col(text).alias("text"))
    words = write_and_read(texts.mapInArrow(_word_counts, "word bigint, form int, n bigint").groupBy("word")
                           .agg(F.min("form").alias("form"), F.sum("n").alias("n")), "class_model")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    model = docs.sparkSession.sparkContext.broadcast(_fit(words, texts, total, classes))

    schema = T.StructType([T.StructField("id", docs.schema[doc_id].dataType), T.StructField("row", T.LongType()),
                           *T._parse_datatype_string(SCORED).fields])
    scored = write_and_read(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(_score(model, ["id"]), schema), "class_model")
    seldom = (scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
              .join(words.filter(F.col("n") < _common_count(total)).select("word", "n"), "word"))
    more = seldom.groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    extra = F.coalesce("more", F.lit(0.0))
    return (scored.drop("words", "times").join(more, "row", "left").select(
        F.col("id").alias(doc_id), F.col("tokens").alias("n_tokens"), (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + extra - F.col("tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + extra).alias("score"))
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def documents_by_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability, from a model that never saw the held-out seventh."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return score_by_classes(docs, ~held_out("doc_id", 7, 2)).withColumn("held_out", held_out("doc_id", 7, 2))
