"""Score texts by logistic mixing of hashed-context bit predictors.

The model writes a text as the codes of its words, bit by bit. Every learned
word has a code: the number of a block of words, and its place in the block by
frequency. Several contexts have their own counts of zeros and ones. Their
predictions are mixed on the logistic scale. The weights depend on how much the
longest context has seen; they are refined online after every part of the bits,
as is a last table that maps the mixed probability to the observed frequency.

There are two layers. In the first, the contexts are the code so far alone, and
with the last very common word of the text, its kind, which tells language and
phrase. A code's probability depends only on code and kind, so the corpus is
reduced to counts of such pairs. All bits of a place depend on pairs of one
block alone, so blocks are learned and scored each by itself, and there are as
many as the words need. Scores of common words are looked up in memory. All
others are dealt out by word, many to a row, and scored where their block is
learned.

Where the word before is itself very common, the kind is that word. After any
other word, a second layer mixes the first one's prediction of a common word
with what was seen after just that word before. For this, common words are
dealt out by the word before them, so these contexts grow with the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.llm.blocks import in_blocks
from chartsift.llm.texts import fold
from chartsift.session import keep

#: A kind is one of the very common words, or none yet. Kinds are also grouped in two ways, by row and column of a square.
CLASSES = 7
KINDS = (CLASSES + 1) ** 2
CONTEXTS = 4
GATES = 24
STEPS = 33
#: Pairs of a word and a kind whose scores are looked up in memory; the words are the commonest.
HELD_SCORES = 1 << 22
#: Words in a block, for the commonest, which follow most kinds, and for others.
COMMON_BLOCK = 1 << 10
BLOCK_WORDS = 1 << 15
#: Pairs looked at between two refinements of the weights, and how often all are.
PART_PAIRS = 20_000
TURNS = 3
#: How far a refinement moves the weights towards the best for what was seen.
RATE = 0.1
#: Words of texts, repeats included, that are dealt to one block, and texts whose words are dealt out at once.
DEALT_BLOCK = 1 << 19
_DEALT_TEXTS = 4_000
_HELD_WORDS = 400_000


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, and an empty one for the text's end."""
    return [*(text or "").encode().lower().split(), b""]


def kinds(code: np.ndarray) -> np.ndarray:
    """For each word, given as its place by frequency or -1, the last very common one before it, counted from 1, or 0."""
    last = np.maximum.accumulate(np.where((code >= 0) & (code < KINDS - 1), np.arange(len(code)), -1))
    last = np.append(-1, last[:-1])
    return np.where(last >= 0, code[last] + 1, 0)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "c"])

    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens(text.as_py()))
            if len(counts) > _HELD_WORDS:
                yield out()
                counts.clear()
    yield out()


def _coded_texts(sent):
    """Each text's words as 32-bit numbers, pairs for common ones and negative hashes for others, and the others, each with a space, and their kinds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, row = sent.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            pairs, rest, rest_kinds, sizes = [], [], [], []
            for text in batch["text"]:
                text = text.as_py()
                words = tokens(text)
                code = np.array([codes.get(w, -1) for w in words])
                kind, rare = kinds(code), np.flatnonzero(code < 0)
                others = [words[i] for i in rare.tolist()]
                pair = code * KINDS + kind
                pair[rare] = [~(crc32(w) >> 1) for w in others]
                pairs.append(pair.astype(np.int32).tobytes())
                rest.append(b" ".join([*others, b""]))
                rest_kinds.append(kind[rare].astype(np.uint8).tobytes())
                sizes.append((len(words), len((text or "").encode())))
            rows = pa.array(np.arange(row, row + len(batch)))
            row += len(batch)
            sizes = np.array(sizes, np.int64).reshape(-1, 2)
            columns = [rows, pa.array(sizes[:, 0]), pa.array(sizes[:, 1]), *(pa.array(x, pa.binary()) for x in (pairs, rest, rest_kinds))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["learn"], *columns], ["doc_id", "learn", "row", "n_tokens", "n_bytes", "pairs", "rest", "rest_kinds"])

    return run


def _common(pairs: bytes) -> np.ndarray:
    pairs = np.frombuffer(pairs, np.int32)
    return pairs[pairs >= 0]


def _pair_counts(blocks: int):
    """How often learned texts have each pair of a block of common words, for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((blocks, COMMON_BLOCK * KINDS), np.uint32)
        for batch in batches:
            for pairs, learn in zip(batch["pairs"].to_pylist(), batch["learn"].to_pylist()):
                if learn:
                    np.add.at(n.reshape(-1), _common(pairs), 1)
        for block, counts in enumerate(n):
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([counts.tobytes()], pa.binary())], ["block", "n"])

    return run


def bits(code: np.ndarray, kind: np.ndarray, classes: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For each bit of the codes, from the first: the bit, where its places begin, and each place's number in every context.

    Codes must be in order of kind and code. A place is a kind with the bits before.
    """
    for place in reversed(range(int(code.max()).bit_length())):
        before = code >> (place + 1)
        starts = np.flatnonzero(np.append(True, (np.diff(before) != 0) | (np.diff(kind) != 0)))
        before, of = before[starts], kind[starts]
        yield code >> place & 1, starts, [before, before * (classes + 1) + of % (classes + 1), before * (classes + 1) + of // (classes + 1)]


class Mixer:
    """Gated weights for the contexts' predictions, and a table that corrects the result."""

    def __init__(self, weights: np.ndarray | None = None, corrections: np.ndarray | None = None):
        self.weights = np.full((GATES, CONTEXTS), 1 / CONTEXTS) if weights is None else weights
        #: How sharply the loss has curved so far, which makes steps smaller with time.
        self.curves = np.full(self.weights.shape, 1e4)
        #: Zeros and ones seen for each gate and step of the mixed prediction; starts at what the prediction says.
        middle = 1 / (1 + np.exp(-np.linspace(-12, 12, STEPS)))
        self.prior = np.stack([1 - middle, middle])[:, None, :] * np.full((1, GATES, 1), 50.0)
        self.corrections = np.zeros((2, GATES, STEPS)) if corrections is None else corrections

    def mix(self, zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gate, inputs and mixed prediction, on the logistic scale."""
        gate = np.minimum(np.log2(zeros[-1] + ones[-1] + 1).astype(np.int64), GATES - 1)
        inputs = np.log((ones + 0.03) / (zeros + 0.03))
        return gate, inputs, np.clip((self.weights[gate].T * inputs).sum(0), -12, 12)

    def refine(self, gate: np.ndarray, inputs: np.ndarray, mixed: np.ndarray, bit: np.ndarray, weight: np.ndarray, rate: float = RATE) -> None:
        p = 1 / (1 + np.exp(-mixed))
        step = np.rint((mixed + 12) * (STEPS - 1) / 24).astype(np.int64)
        for value in (0, 1):
            self.corrections[value] += np.bincount(gate * STEPS + step, weight * (bit == value), GATES * STEPS).reshape(GATES, STEPS)
        error, curve = weight * (bit - p), weight * np.maximum(p * (1 - p), 1e-4)
        for k in range(len(inputs)):
            pull = np.bincount(gate, error * inputs[k], GATES)
            self.curves[:, k] += np.bincount(gate, curve * inputs[k] ** 2, GATES)
            self.weights[:, k] += rate * pull / self.curves[:, k]

    def probability(self, gate: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        """Of a one: the mean of the mixed prediction and the corrected one, interpolated between steps."""
        zeros, ones = self.corrections + self.prior
        table = ones / (zeros + ones)
        at = (mixed + 12) * (STEPS - 1) / 24
        low = np.minimum(at.astype(np.int64), STEPS - 2)
        corrected = table[gate, low] * (low + 1 - at) + table[gate, low + 1] * (at - low)
        return np.clip((corrected + 1 / (1 + np.exp(-mixed))) / 2, 1e-7, 1 - 1e-7)


def code_scores(code: np.ndarray, kind: np.ndarray, n: np.ndarray, classes: int) -> np.ndarray:
    """log10 of the probability of each pair's code after its kind, learned from how often the pairs occur.

    Where all learned codes go on with the same bit, that bit is certain.
    """
    order = np.lexsort((code, kind))
    # A code seen once would be unknown without this occurrence, so it tells nothing about known ones.
    weight = (n * (np.bincount(code, n)[code] > 1))[order]
    code, kind, n = code[order], kind[order], n[order]
    mixer, steps = Mixer(), []
    for bit, starts, contexts in bits(code, kind, classes):
        own, learned = (np.stack([np.add.reduceat(x * (bit == value), starts) for value in (0, 1)]) for x in (n, weight))
        zeros, ones = (np.stack([*(np.bincount(context, x)[context] for context in contexts), x]).astype(np.float32) for x in own)
        open_ = np.flatnonzero((zeros[0] > 0) & (ones[0] > 0))
        steps.append((bit, starts, open_, zeros[:, open_], ones[:, open_], learned[:, open_].T.reshape(-1)))
    for turn in range(TURNS):
        mixer.corrections[:] = 0
        for _, _, _, zeros, ones, learned in steps:
            seen = np.flatnonzero(learned)
            for start in range(0, len(seen), PART_PAIRS):
                part = seen[start : start + PART_PAIRS]
                place, b = part >> 1, part & 1
                # A bit must not be predicted from itself: one occurrence is taken out of the counts.
                mixer.refine(*mixer.mix(zeros[:, place] - (b == 0), ones[:, place] - b), b, learned[part])
    found = np.zeros(len(code))
    for bit, starts, open_, zeros, ones, _ in steps:
        gate, _, mixed = mixer.mix(zeros, ones)
        p = mixer.probability(gate, mixed)
        logs = np.zeros((2, len(starts)))
        logs[:, open_] = np.log10([1 - p, p])
        found += logs[bit, np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(code))))]
    out = np.empty(len(code))
    out[order] = found
    return out


def _scored_block(table: pa.Table) -> pa.Table:
    table = table.sort_by([("code", "ascending"), ("kind", "ascending")])
    code, kind, n = (table[c].to_numpy() for c in ("code", "kind", "n"))
    return table.select(["block", "code", "kind"]).append_column("score", pa.array(code_scores(code, kind, n, CLASSES) if len(code) else [], pa.float64()))


def _rest_blocks(pairs: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash and block of each word that is not common."""
    hashes = ~pairs[pairs < 0].astype(np.int64)
    return hashes, hashes * blocks >> 31


def _rest_counts(blocks: int):
    """How often learned texts have words of each block of those that are not common, after each kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(blocks * KINDS, np.int64)
        for batch in batches:
            for pairs, kind, learn in zip(*(batch[c].to_pylist() for c in ("pairs", "rest_kinds", "learn"))):
                if learn and kind:
                    np.add.at(n, _rest_blocks(np.frombuffer(pairs, np.int32), blocks)[1] * KINDS + np.frombuffer(kind, np.uint8), 1)
        met = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*np.divmod(met, KINDS), n[met])], ["block", "kind", "n"])

    return run


def _scored_common_block(table: pa.Table) -> pa.Table:
    """Scores of all pairs of a block, and how often each kind comes before it."""
    if not len(table):
        return pa.table({"block": pa.array([], pa.int64()), "n": pa.array([], pa.binary()), "score": pa.array([], pa.binary())})
    n = np.zeros(COMMON_BLOCK * KINDS, np.int64)
    for counts in table["n"]:
        n += np.frombuffer(counts.as_py(), np.uint32)
    score = code_scores(*np.divmod(np.arange(len(n)), KINDS), n, CLASSES)
    return pa.table({"block": table["block"][:1], "n": [n.reshape(-1, KINDS).sum(0).tobytes()], "score": [score.astype(np.float32).tobytes()]})


def prediction_tree(score: np.ndarray) -> np.ndarray:
    """Probability of every beginning of a code, for each kind, from the log10 scores of all pairs; the root is row 1."""
    size = 1 << max(0, len(score) // KINDS - 1).bit_length()
    tree = np.zeros((2 * size, KINDS), np.float32)
    tree[size : size + len(score) // KINDS] = 10 ** score.reshape(-1, KINDS)
    while size > 1:
        size //= 2
        tree[size : 2 * size] = tree[2 * size : 4 * size : 2] + tree[2 * size + 1 : 4 * size : 2]
    return tree


def following_scores(before: np.ndarray, code: np.ndarray, kind: np.ndarray, n: np.ndarray, tree: np.ndarray) -> np.ndarray:
    """log10 of the probability of each code after its kind and the word before, in order of word before and code.

    Where nothing was seen after the word before and the code's first bits, the first layer's prediction stands.
    """
    depth = (len(tree) // 2).bit_length() - 1
    mixer, steps = Mixer(np.tile([0.8, 0.2], (GATES, 1))), []
    out, open_ = np.log10(tree[1, kind].astype(float)), np.arange(len(code))
    for place in reversed(range(depth)):
        node, word = (code[open_] + (1 << depth)) >> place, before[open_]
        starts = np.flatnonzero(np.append(True, (np.diff(node >> 1) != 0) | (np.diff(word) != 0)))
        lengths, times, bit = np.diff(np.append(starts, len(open_))), n[open_], node & 1
        ones, both = (np.repeat(np.add.reduceat(x, starts), lengths) for x in (times * bit, times))
        stands = both == 0
        ended = open_[stands]
        out[ended] += np.log10(tree[code[ended] + (1 << depth), kind[ended]] / tree[node[stands] >> 1, kind[ended]])
        open_, node, bit, ones, both = (x[~stands] for x in (open_, node, bit, ones, both))
        if not len(open_):
            break
        this, other = tree[node, kind[open_]], tree[node ^ 1, kind[open_]]
        free = other > 0
        expected = np.where(bit == 1, this, other)[free] / (this + other)[free] * 1e6
        steps.append((open_[free].astype(np.int32), bit[free].astype(np.int8), np.stack([1e6 - expected, (both - ones)[free]]).astype(np.float32), np.stack([expected, ones[free]]).astype(np.float32)))
    for open_, bit, zeros, ones in steps:
        learned = np.flatnonzero(n[open_])
        for start in range(0, len(learned), PART_PAIRS):
            part = learned[start : start + PART_PAIRS]
            b = bit[part]
            # A bit must not be predicted from itself: one occurrence is taken out of the counts after the word before.
            own = np.stack([np.zeros_like(b), np.ones_like(b)])
            mixer.refine(*mixer.mix(zeros[:, part] - own * (b == 0), ones[:, part] - own * b), b, n[open_[part]])
    for open_, bit, zeros, ones in steps:
        gate, _, mixed = mixer.mix(zeros, ones)
        p = mixer.probability(gate, mixed)
        out[open_] += np.log10(np.where(bit == 1, p, 1 - p))
    return out


def _follows(pairs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common words after a word that is not very common, and for all words the one before; texts begin at ``starts``."""
    before = np.append(np.int32(0), pairs[:-1])
    before = np.where(before >= 0, before // KINDS, before)
    before[starts] = 0
    return (pairs >= 0) & ((before < 0) | (before >= KINDS - 1)), before


def _text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """A bounded number of texts at once, numbered without gaps, and the first one's number."""
    for batch in batches:
        rows = batch["row"].to_numpy()
        # Texts are numbered in order, but a batch may hold the end of one run of numbers and the start of the next.
        cuts = np.union1d(np.arange(0, len(rows), _DEALT_TEXTS), np.flatnonzero(np.diff(rows) != 1) + 1).astype(int).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(rows)]):
            yield rows[start], batch.slice(start, end - start)


def _marked(text: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Each text's place after the first, and in the last bit whether it is learned."""
    return (text * 2 + batch["learn"].to_numpy(zero_copy_only=False)[text]).astype(np.uint16)


def _dealt_words(blocks: int):
    """Common words by the word before them, many to a row, each with its text's place after the first and whether it is learned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, batch in _text_parts(batches):
            texts = [np.frombuffer(x, np.int32) for x in batch["pairs"].to_pylist()]
            ends, pairs = np.cumsum([len(x) for x in texts]), np.concatenate(texts)
            chosen, before = _follows(pairs, np.append(0, ends[:-1]))
            chosen = np.flatnonzero(chosen)
            before = before[chosen].astype(np.int32)
            block = (before.astype(np.uint32) * np.uint32(2654435761)).astype(np.int64) * blocks >> 32
            order = np.argsort(block << 32 | before.astype(np.uint32))
            block, before, chosen = block[order], before[order], chosen[order]
            text = _marked(np.searchsorted(ends, chosen, "right"), batch)
            at = np.searchsorted(block, np.arange(blocks + 1))
            filled = np.flatnonzero(np.diff(at))
            columns = [pa.array([x[at[b] : at[b + 1]].tobytes() for b in filled], pa.binary()) for x in (text, before, pairs[chosen])]
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array(np.full(len(filled), first)), *columns], ["block", "first", "text", "before", "pair"])

    return run


def _dealt_rest(blocks: int):
    """Words that are not common, many to a row, each with its kind, its text's place after the first and whether that is learned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, batch in _text_parts(batches):
            words, kinds_ = (batch[c].to_pylist() for c in ("rest", "rest_kinds"))
            text = np.repeat(np.arange(len(batch)), [len(x) for x in kinds_])
            words, kind = b"".join(words).split(b" "), np.frombuffer(b"".join(kinds_), np.uint8)
            hashes, block = _rest_blocks(np.frombuffer(b"".join(batch["pairs"].to_pylist()), np.int32), blocks)
            # Equal words stand together, which compresses well.
            order = np.argsort(block << 31 | hashes, kind="stable")
            words, kind, text = [words[i] for i in order.tolist()], kind[order], _marked(text[order], batch)
            at = np.searchsorted(block[order], np.arange(blocks + 1))
            filled = np.flatnonzero(np.diff(at))
            columns = [[b" ".join([*words[at[b] : at[b + 1]], b""]) for b in filled], *([x[at[b] : at[b + 1]].tobytes() for b in filled] for x in (kind, text))]
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array(np.full(len(filled), first)), *(pa.array(x, pa.binary()) for x in columns)], ["block", "first", "word", "kind", "text"])

    return run


def _rest_scores(sent, unknown: float):
    """How often a block's words are learned, and their scores, for each place in the texts; as many to a row as came."""

    def run(table: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table([table["first"], *[pa.array([], pa.binary())] * 3], ["first", "text", "c", "score"])
        text, kind = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("text", np.uint16), ("kind", np.uint8)))
        words = pa.array(b"".join(table["word"].to_pylist()).split(b" ")[:-1], pa.binary()).dictionary_encode()
        word = words.indices.to_numpy()
        c = np.bincount(word, text & 1, len(words.dictionary)).astype(np.int64)
        order = pc.sort_indices(pa.table({"c": c, "word": words.dictionary}), [("c", "descending"), ("word", "ascending")]).to_numpy()
        code = np.empty(len(c), np.int64)
        code[order] = np.arange(len(c))
        score, known = np.full(len(word), math.log10(unknown)), np.flatnonzero(c[word])
        if len(known):
            pair, which = np.unique(code[word[known]] * KINDS + kind[known], return_inverse=True)
            within = code_scores(*np.divmod(pair, KINDS), np.bincount(which, text[known] & 1).astype(np.int64), CLASSES)
            score[known] = within[which] + sent.value[table["block"][0].as_py(), kind[known]]
        ends = np.cumsum([len(x.as_py()) for x in table["kind"]])
        columns = ((text >> 1).astype(np.uint16), c[word].astype(np.uint32), score.astype(np.float32))
        return pa.table([table["first"], *(pa.array([x.tobytes() for x in np.split(column, ends[:-1])], pa.binary()) for column in columns)], ["first", "text", "c", "score"])

    return run


def _following_sums(sent):
    """Sums of a block's scores for each text, as many to a row as came."""
    trees: list[np.ndarray] = []

    def run(table: pa.Table) -> pa.Table:
        text, before, pair = ([np.frombuffer(x, kind) for x in table[c].to_pylist()] for c, kind in (("text", np.uint16), ("before", np.int32), ("pair", np.int32)))
        sums = []
        if text:
            if not trees:
                trees.append(prediction_tree(sent.value[1]))
            key, which = np.unique(np.concatenate(before).astype(np.int64) << 32 | np.concatenate(pair), return_inverse=True)
            n = np.bincount(which, np.concatenate(text) & 1, len(key)).astype(np.int64)
            score = following_scores(key >> 32, *np.divmod(key & 0xFFFFFFFF, KINDS), n, trees[0])[which]
            for x, part in zip(text, np.split(score, np.cumsum([len(x) for x in text])[:-1])):
                met, of = np.unique(x >> 1, return_inverse=True)
                sums.append((met.astype(np.uint16).tobytes(), np.bincount(of, part).astype(np.float32).tobytes()))
        return pa.table({"first": table["first"], "text": pa.array([x for x, _ in sums], pa.binary()), "score": pa.array([x for _, x in sums], pa.binary())})

    return run


def _text_sums(unknown: float):
    """Each text's sums over all blocks; ``c`` is null for common words, which are counted elsewhere."""

    def run(table: pa.Table) -> pa.Table:
        n_known, base, score = sums = np.zeros((3, _DEALT_TEXTS))
        for text, c, scores_ in zip(*(table[x].to_pylist() for x in ("text", "c", "score"))):
            text = np.frombuffer(text, np.uint16)
            score += np.bincount(text, np.frombuffer(scores_, np.float32), _DEALT_TEXTS)
            if c is not None:
                c = np.frombuffer(c, np.uint32)
                n_known += np.bincount(text, c > 0, _DEALT_TEXTS)
                base += np.bincount(text, np.log10((c + 0.5) * 2 * unknown), _DEALT_TEXTS)
        met = np.flatnonzero(sums.any(0))
        columns = [met + (table["first"][0].as_py() if len(table) else 0), n_known[met].astype(np.int64), base[met], score[met]]
        return pa.table(columns, ["row", "more_n_known", "more_base", "more_score"])

    return run


def _common_sums(sent):
    """Each text's sums over its common words; scores only of those that the first layer alone predicts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, score = sent.value
        for batch in batches:
            sums = []
            for x in batch["pairs"].to_pylist():
                pairs = np.frombuffer(x, np.int32)
                common = pairs[pairs >= 0]
                sums.append((len(common), base[common // KINDS].sum(), score[pairs[(pairs >= 0) & ~_follows(pairs, [0])[0]]].sum(dtype=float)))
            sums = np.array(sums, float).reshape(-1, 3)
            sums = [pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1]), pa.array(sums[:, 2])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "learn", "row", "n_tokens", "n_bytes")), *sums], ["doc_id", "learn", "row", "n_tokens", "n_bytes", "n_known", "base", "score"])

    return run


def scores(docs: DataFrame, learn: Column, held_scores: int = HELD_SCORES) -> DataFrame:
    """Log-probabilities of all whole texts of ``docs`` (``doc_id``, ``text``), learning from those where ``learn`` holds.

    Returns ``doc_id``; ``learn``; ``n_tokens``, words and one end; ``n_known``,
    those that occur in the learned texts; ``train_tokens``, the learned texts'
    tokens; ``base_score``, the log10 probability by single-word counts with
    half a count added to each and to one unknown word; ``score``, the mixing
    model's; ``bits_per_byte``, the same as bits for each byte of the text, null
    if it has none. Both models take all unknown words for one, equally likely
    in both. Null texts are empty. Rows that share a doc_id are scored each.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(learn, F.lit(True)).alias("learn"))
    words = keep(texts.where("learn").select("text").mapInArrow(_word_counts, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c")))
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    common = words.orderBy(F.desc("c"), "word").limit(max(1, held_scores // KINDS)).toArrow()
    codes = {w: k for k, w in enumerate(common["word"].to_pylist())}
    kind = texts.schema["doc_id"].dataType.simpleString()
    ids = f"doc_id {kind}, learn boolean, row long, n_tokens long, n_bytes long"
    coded = keep(texts.mapInArrow(_coded_texts(spark.sparkContext.broadcast(codes)), f"{ids}, pairs binary, rest binary, rest_kinds binary"), "zstd")
    n_tokens, n_rest = coded.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("n_tokens", F.octet_length("rest_kinds")))).first()

    # Blocks of common words come first; the others' have numbers that differ from theirs in the first bit.
    first = 1 << (len(codes) // COMMON_BLOCK).bit_length()
    rest_blocks = max(1, -(-(distinct - len(codes)) // BLOCK_WORDS), -(-n_rest // DEALT_BLOCK))
    counts = coded.select("pairs", "learn").mapInArrow(_pair_counts(-(-len(codes) // COMMON_BLOCK)), "block long, n binary")
    held = in_blocks(counts, ["block"], ["n"], _scored_common_block, "block long, n binary, score binary").toArrow().sort_by("block")
    n_common = np.frombuffer(b"".join(held["n"].to_pylist()), np.int64)
    score = np.frombuffer(b"".join(held["score"].to_pylist()), np.float32).reshape(-1, COMMON_BLOCK, KINDS)
    del held
    rest_n = coded.select("pairs", "rest_kinds", "learn").mapInArrow(_rest_counts(rest_blocks), "block long, kind long, n long")
    cells = spark.range((first + rest_blocks) * KINDS).select((F.col("id") / KINDS).cast("long").alias("code"), (F.col("id") % KINDS).alias("kind"), F.lit(0).cast("long").alias("n"))
    block, kind = np.divmod(np.arange(len(n_common)), KINDS)
    cells = cells.union(spark.createDataFrame(pa.table({"code": block, "kind": kind, "n": n_common}))).union(rest_n.select(F.col("block") + first, "kind", "n"))
    cells = cells.groupBy("code", "kind").agg(F.sum("n").alias("n")).withColumn("block", F.lit(0).cast("long"))
    block_score = in_blocks(cells, ["block"], ["code", "kind", "n"], _scored_block, "block long, code long, kind long, score double").toArrow().sort_by([("code", "ascending"), ("kind", "ascending")])

    unknown = 0.5 / (total + 0.5 * (distinct + 1))
    known = math.log10(1 - unknown) if total else 0.0
    block_score = block_score["score"].to_numpy().reshape(-1, KINDS) + known
    score = (score + block_score[: len(score), None].astype(np.float32)).reshape(-1)[: len(codes) * KINDS]
    base = np.log10((common["c"].to_numpy() + 0.5) * 2 * unknown)
    sent = spark.sparkContext.broadcast((base, score))
    sums = coded.select("doc_id", "learn", "row", "n_tokens", "n_bytes", "pairs").mapInArrow(_common_sums(sent), f"{ids}, n_known long, base double, score double")

    dealt = coded.select("row", "learn", "pairs", "rest", "rest_kinds").mapInArrow(_dealt_rest(rest_blocks), "block long, first long, word binary, kind binary, text binary")
    rest_score = spark.sparkContext.broadcast(block_score[first:])
    rest = in_blocks(dealt, ["block"], ["first", "word", "kind", "text"], _rest_scores(rest_score, unknown), "first long, text binary, c binary, score binary")
    dealt_blocks = n_tokens // DEALT_BLOCK + 1
    dealt = coded.select("row", "learn", "pairs").mapInArrow(_dealt_words(dealt_blocks), "block long, first long, text binary, before binary, pair binary")
    following = in_blocks(dealt, ["block"], ["first", "text", "before", "pair"], _following_sums(sent), "first long, text binary, score binary")
    rest = rest.unionByName(following, allowMissingColumns=True)
    rest = keep(in_blocks(rest, ["first"], ["text", "c", "score"], _text_sums(unknown), "row long, more_n_known long, more_base double, more_score double"))
    both = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(name) for c, name in (("base", "base_score"), ("score", "score"))]
    n_known = (F.col("n_known") + F.coalesce("more_n_known", F.lit(0))).cast("long").alias("n_known")
    found = sums.join(rest, "row", "left").select("doc_id", "learn", "n_tokens", n_known, F.lit(total).cast("long").alias("train_tokens"), *both, "n_bytes")
    bits_per_byte = F.when(F.col("n_bytes") > 0, F.col("score") * -np.log2(10).item() / F.col("n_bytes"))
    return found.withColumn("bits_per_byte", bits_per_byte).drop("n_bytes")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document, a fifth of them held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = scores(docs, fold(F.col("doc_id")) != 1)
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
