"""A causal self-attention language model over subword ids, trained and applied with numpy.

A token is predicted from a window of tokens before it: the model gives the chance of the token's class. Frequent tokens are
classes of their own. Another token's share of its class is its share there after the token before it in the training text,
smoothed by its share in the whole training text. The chance of a class takes two steps: a first choice among the most frequent
classes and groups of all others, and for those a second one within the group. Classes and shares come from counts of neighbouring tokens, which may cover far
more text than the weights are trained on. Texts are scored in windows that overlap by half, so that each token is scored once and, but for a text's start, with at least half a window before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

WINDOW = 32
SIZE = 32
CLASSES = 320
#: Classes that less frequent tokens share.
SHARED = 64
#: Classes that the first choice names by themselves; the others come in groups of this size, the shared ones as the last.
GROUP = 64
GROUPS = CLASSES // GROUP - 1
#: The model's outputs for each choice: first the groups and the most frequent classes, then each group's classes.
CHOICES = [slice(0, GROUPS + GROUP), *(slice(GROUPS + i, GROUPS + i + GROUP) for i in range(GROUP, CLASSES, GROUP))]
#: How many tokens the smoothing of the counts of neighbouring tokens weighs.
SMOOTHING = 4.0

#: Sums counts of neighbouring tokens: takes a function that gives each pair (before, after) a group, or -1 to leave it out, and
#: returns the distinct groups and their sums.
Sums = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], tuple[np.ndarray, np.ndarray]]


class Pairs(NamedTuple):
    """How often tokens follow another token."""

    keys: np.ndarray  # token before * vocabulary + token, in order
    counts: np.ndarray
    totals: np.ndarray  # of each token before and each shared class


class Model(NamedTuple):
    weights: dict[str, np.ndarray]
    classes: np.ndarray  # of each token id
    shares: np.ndarray  # each id's share of its class
    pairs: Pairs
    edge: int  # the id that stands before and after each text


def pair_counts(texts: list[np.ndarray], vocabulary: int, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of neighbouring tokens (token before * vocabulary + token) in order, and how often they occur."""
    line = _framed(texts, edge)[0]
    return np.unique(line[:-1] * vocabulary + line[1:], return_counts=True)


def grouped(before: np.ndarray, after: np.ndarray, counts: np.ndarray, group: Callable) -> tuple[np.ndarray, np.ndarray]:
    """The distinct groups of some pairs and the sums of their counts."""
    keys = group(before, after)
    found, place = np.unique(keys[keys >= 0], return_inverse=True)
    sums = np.zeros(len(found), np.int64)
    np.add.at(sums, place, counts[keys >= 0])
    return found, sums


def _classes(sums: Sums, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes and shares of all ids; less frequent ones are grouped by the tokens that they follow."""
    counts = np.full(vocabulary, 0.1)
    ids, total = sums(lambda before, after: after)
    counts[ids] += total
    order, alone = np.argsort(-counts, kind="stable"), CLASSES - SHARED
    classes = np.full(vocabulary, CLASSES - 1)
    classes[order[:alone]] = np.arange(alone)
    keys, count = sums(lambda before, after: np.where(classes[after] == CLASSES - 1, after * CLASSES + classes[before], -1))
    ids, place = np.unique(keys // CLASSES, return_inverse=True)
    if len(ids) > SHARED:
        follows = np.zeros((len(ids), CLASSES), np.float32)
        follows[place, keys % CLASSES] = count
        total = follows.sum(axis=1)
        follows = np.sqrt(follows / total[:, None])
        middle = follows[np.argsort(-total)[:SHARED]]
        for _ in range(10):
            group = (follows @ middle.T).argmax(axis=1)
            sizes = np.zeros_like(middle)
            np.add.at(sizes, group, follows * total[:, None])
            middle = sizes / np.maximum(1e-9, np.linalg.norm(sizes, axis=1, keepdims=True))
        classes[ids] = alone + group
    return classes, (counts / np.bincount(classes, counts, CLASSES)[classes]).astype(np.float32)


def _totals(sums: Sums, classes: np.ndarray) -> np.ndarray:
    """How often each token stands before each shared class."""
    alone, totals = CLASSES - SHARED, np.zeros(len(classes) * SHARED, np.float32)
    keys, count = sums(lambda before, after: np.where(classes[after] >= alone, before * SHARED + classes[after] - alone, -1))
    totals[keys] = count
    return totals.reshape(-1, SHARED)


def _log_shares(model: Model, before: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The natural logarithm of each target's share of its class after the token before it."""
    out, kind = np.zeros(len(target), np.float32), model.classes[target] - (CLASSES - SHARED)
    rare = np.flatnonzero(kind >= 0)
    before, target, kind = before[rare], target[rare], kind[rare]
    keys = before * len(model.classes) + target
    place = np.searchsorted(model.pairs.keys[:-1], keys)
    count = np.where(model.pairs.keys[place] == keys, model.pairs.counts[place], 0) if len(model.pairs.keys) else 0
    out[rare] = np.log((count + SMOOTHING * model.shares[target]) / (model.pairs.totals[before, kind] + SMOOTHING))
    return out


def _times(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """x @ w as one product of two matrices."""
    return (x.reshape(-1, x.shape[-1]) @ w).reshape(*x.shape[:-1], -1)


def _forward(w: dict[str, np.ndarray], ids: np.ndarray, new: int = 0) -> dict[str, np.ndarray]:
    """Attention of the tokens from `new` on to themselves and to those before them in their window."""
    x = w["ids"][ids] + w["places"]
    last = np.ascontiguousarray(x[:, new:])
    q, k, v = _times(last, w["query"] * np.float32(SIZE**-0.5)), _times(x, w["key"]), _times(x, w["value"])
    scores = q @ k.transpose(0, 2, 1)
    scores += np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)[new:]
    scores -= scores.max(axis=-1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=-1, keepdims=True)
    return {"x": x, "q": q, "k": k, "v": v, "a": scores, "h": last + scores @ v}


def _chances(odds: np.ndarray) -> np.ndarray:
    odds -= odds.max(axis=-1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=-1, keepdims=True)
    return odds


def _outputs(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The output that each class has in the first choice, and its own; they are the same for the most frequent classes."""
    return np.where(classes < GROUP, GROUPS + classes, classes // GROUP - 1), GROUPS + classes


def _gradients(w: dict[str, np.ndarray], ids: np.ndarray, targets: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
    s = _forward(w, ids)
    found, targets = s["h"].reshape(-1, SIZE), targets.reshape(-1)
    share, (first, own) = (real.reshape(-1, 1) / max(1, real.sum())).astype(np.float32), _outputs(targets)
    dh, out, bias = np.zeros_like(found), np.zeros_like(w["out"]), np.zeros_like(w["bias"])
    for group, choice in enumerate(CHOICES):
        rows = np.flatnonzero(targets // GROUP == group) if group else slice(None)
        wrong = _chances(found[rows] @ w["out"][:, choice] + w["bias"][choice])
        wrong[np.arange(len(wrong)), (own if group else first)[rows] - choice.start] -= 1
        wrong *= share[rows]
        dh[rows] += wrong @ w["out"][:, choice].T
        out[:, choice], bias[choice] = found[rows].T @ wrong, wrong.sum(axis=0)
    dh = dh.reshape(s["h"].shape)
    flat = lambda a, b: a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])
    da = dh @ s["v"].transpose(0, 2, 1)
    ds = s["a"] * (da - (da * s["a"]).sum(axis=-1, keepdims=True))
    dq, dk, dv = ds @ s["k"], ds.transpose(0, 2, 1) @ s["q"], s["a"].transpose(0, 2, 1) @ dh
    dq *= np.float32(SIZE**-0.5)
    dx = dh + _times(dq, w["query"].T) + _times(dk, w["key"].T) + _times(dv, w["value"].T)
    return {"out": out, "bias": bias, "query": flat(s["x"], dq), "key": flat(s["x"], dk), "value": flat(s["x"], dv), "places": dx.sum(axis=0), "ids": dx}


def windows(lengths: np.ndarray, overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and first token of each window over texts of the given lengths."""
    step = WINDOW - overlap
    count = 1 + np.maximum(0, -(-(lengths - WINDOW) // step))
    text = np.repeat(np.arange(len(lengths)), count)
    return text, step * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))


def _framed(texts: list[np.ndarray], edge: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts with the edge id around each, behind each other; their starts and the numbers of tokens to predict."""
    lengths = np.array([len(x) + 1 for x in texts], np.int64)
    line = np.concatenate([y for x in texts for y in ((edge,), x)] + [(edge,)]).astype(np.int64)
    return line, np.cumsum(lengths) - lengths, lengths


def train(texts: list[np.ndarray], vocabulary: int, edge: int, steps: int = 1500, batch: int = 64, rate: float = 0.01, seed: int = 3, sums: Sums | None = None) -> Model:
    """Train on the token ids of some texts with Adam.

    With `sums`, classes, shares and totals come from the counts that it sums, and the model's pairs are left for the caller to
    fill in; otherwise all come from the same texts.
    """
    random = np.random.default_rng(seed)
    line, begin, lengths = _framed(texts, edge)
    keys, counts = (np.zeros(0, np.int64),) * 2 if sums else pair_counts(texts, vocabulary, edge)
    sums = sums or (lambda group: grouped(*np.divmod(keys, vocabulary), counts, group))
    classes, shares = _classes(sums, vocabulary)
    pairs = Pairs(keys, counts, _totals(sums, classes))
    normal = lambda *shape: random.normal(0, SIZE**-0.5, shape).astype(np.float32)
    w = {"ids": normal(vocabulary, SIZE), "places": normal(WINDOW, SIZE) * 0, "query": normal(SIZE, SIZE), "key": normal(SIZE, SIZE), "value": normal(SIZE, SIZE) * 0}
    common = np.bincount(classes[line[1:]], minlength=CLASSES)
    common = np.concatenate((common.reshape(-1, GROUP).sum(axis=1)[1:], common))
    w |= {"out": normal(SIZE, len(common)), "bias": np.log(common + 1).astype(np.float32)}
    seen = np.unique(line)
    w["ids"][np.setdiff1d(np.arange(vocabulary), seen)] = 0
    text, start = windows(lengths, 0)
    descent = _Descent(w, classes)
    for step in range(steps if len(texts) else 0):
        pick = random.integers(0, len(text), batch)
        pace = rate * (1 - step / steps) * min(1, (step + 1) / 50)
        descent.step(line, begin[text[pick]], start[pick], lengths[text[pick]], pace)
    return Model(w, classes, shares, pairs, edge)


class _Descent:
    """Changes weights in place by steps of Adam."""

    def __init__(self, weights: dict[str, np.ndarray], classes: np.ndarray):
        self.weights, self.classes, self.steps = weights, classes, 0
        self.first, self.second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def step(self, line: np.ndarray, begin: np.ndarray, start: np.ndarray, length: np.ndarray, pace: float) -> None:
        """Learn from one window of each of some texts, given where the texts begin in the line and their lengths."""
        at = start[:, None] + np.arange(WINDOW)
        real = at < length[:, None]
        at = begin[:, None] + np.minimum(at, length[:, None] - 1)
        self.steps += 1
        pace *= (1 - 0.99**self.steps) ** 0.5
        for name, change in _gradients(self.weights, line[at], self.classes[line[at + 1]], real).items():
            rows = slice(None)
            if name == "ids":
                order = np.argsort(ids := line[at].reshape(-1))
                rows, group = np.unique(ids[order], return_index=True)
                change = np.add.reduceat(change.reshape(-1, SIZE)[order], group)
            first, second = self.first[name], self.second[name]
            first[rows] = moved = 0.9 * first[rows] + 0.1 * change
            second[rows] = spread = 0.99 * second[rows] + 0.01 * change**2
            self.weights[name][rows] -= np.float32(pace) * moved / (np.sqrt(spread) + np.float32(1e-8))


def _rows(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All weights as rows of one matrix: those of each token, then the others, which belong to all tokens."""
    others = np.concatenate([x.reshape(-1) for name, x in weights.items() if name != "ids"])
    return np.concatenate((weights["ids"], np.resize(others, (-(-len(others) // SIZE), SIZE))))


def learn_all(model: Model, parts: Iterable[list[np.ndarray]], batch: int = 64, rate: float = 0.005) -> np.ndarray:
    """Go on from a model's weights, learning once from every window of all texts, which come in parts.

    Returns for each row of weights its change times the number of tokens that bear on it, and that number. Such results may be
    added up over shares of a corpus that were learned apart.
    """
    random, seen = np.random.default_rng(5), np.zeros(len(model.classes), np.int64)
    descent = _Descent({name: x.copy() for name, x in model.weights.items()}, model.classes)
    for texts in parts:
        line, begin, lengths = _framed(texts, model.edge)
        text, start = windows(lengths, 0)
        order = random.permutation(len(text))
        for pick in (order[i : i + batch] for i in range(0, len(order), batch)):
            descent.step(line, begin[text[pick]], start[pick], lengths[text[pick]], rate * min(1, (descent.steps + 1) / 50))
        seen += np.bincount(line[:-1], minlength=len(seen))
    changes = _rows(descent.weights) - _rows(model.weights)
    seen = np.concatenate((seen, np.full(len(changes) - len(seen), seen.sum())))[:, None]
    return np.hstack((changes * seen, seen)).astype(np.float32)


def changed(model: Model, sums: np.ndarray) -> Model:
    """The model with the mean of all changes that `learn_all` found, given the sum of its results."""
    rows = _rows(model.weights) + (sums[:, :-1] / np.maximum(1, sums[:, -1:])).astype(np.float32)
    weights, others, at = {"ids": rows[: len(model.classes)]}, rows[len(model.classes) :].reshape(-1), 0
    for name, x in model.weights.items():
        if name != "ids":
            weights[name], at = others[at : at + x.size].reshape(x.shape), at + x.size
    return model._replace(weights=weights)


def _exponentials(odds: np.ndarray, seen: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray | float]:
    """The exponentials of odds, in place; if some are far from 0, less the greatest one seen in each row, which is returned too."""
    top = 0.0
    if max(odds.max(initial=0), -odds.min(initial=0)) > 60:
        top = np.where(seen, odds, -np.inf).max(axis=-1, keepdims=True)
        np.minimum(odds - top, 0, out=odds)
    return np.exp(odds, out=odds), top


def _log_chances(choices: list[tuple[np.ndarray, np.ndarray]], found: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The natural logarithm of the chance of each class, given what the attention found; `choices` are weights and biases."""
    first, out, group = _outputs(classes)[0], np.zeros(len(found), np.float32), classes // GROUP
    for k, (weights, bias) in enumerate(choices):
        rows = np.flatnonzero(group == k) if k else slice(None)
        place = classes[rows] % GROUP if k else first
        if len(place):
            odds = found[rows] @ weights
            own = odds[np.arange(len(odds)), place] + bias[place]
            odds, top = _exponentials(odds)
            out[rows] += own - np.log(odds @ np.exp(bias - bias.max())) - bias.max() - np.ravel(top)
    return out


def score(model: Model, texts: list[np.ndarray], batch: int = 128) -> np.ndarray:
    """The log10 probability of each text's tokens and its end.

    Query, key and value are sums of a token's part and a place's part, so each distinct token is multiplied once.
    """
    w = model.weights
    line, begin, lengths = _framed(texts, model.edge)
    text, start = windows(lengths, WINDOW // 2)
    known, line = np.unique(line, return_inverse=True)
    # Only tokens that are scored need a query; all in the window need a key and a value.
    asking, asked = np.hstack((w["query"] * np.float32(SIZE**-0.5), np.eye(SIZE, dtype=np.float32))), np.hstack((w["key"], w["value"]))
    (asking, asking_place), (asked, asked_place) = ((w["ids"][known] @ x, w["places"] @ x) for x in (asking, asked))
    rows = np.empty((2, batch * WINDOW, 2 * SIZE), np.float32)
    sums, every = np.zeros(len(texts)), np.ones(WINDOW, np.float32)
    choices = [(np.ascontiguousarray(w["out"][:, x]), w["bias"][x]) for x in CHOICES]
    for new, chosen in ((0, np.flatnonzero(start == 0)), (WINDOW // 2, np.flatnonzero(start))):
        seen = np.tril(np.ones((WINDOW, WINDOW), np.float32))[new:]
        for part in (chosen[i : i + batch] for i in range(0, len(chosen), batch)):
            k, at = text[part], start[part][:, None] + np.arange(WINDOW)
            real = (at < lengths[k][:, None])[:, new:]
            at = begin[k][:, None] + np.minimum(at, lengths[k][:, None] - 1)
            scored = asking.take(line[at[:, new:]], axis=0, out=rows[0][: len(part) * (WINDOW - new)].reshape(len(part), -1, 2 * SIZE), mode="clip")
            scored += asking_place[new:]
            window = asked.take(line[at], axis=0, out=rows[1][: len(part) * WINDOW].reshape(len(part), -1, 2 * SIZE), mode="clip")
            window += asked_place
            query, own, key, value = scored[..., :SIZE], scored[..., SIZE:], window[..., :SIZE], window[..., SIZE:]
            weight = _exponentials(query @ key.transpose(0, 2, 1), seen > 0)[0]
            weight *= seen
            found = weight @ value
            found /= (weight @ every)[..., None]
            found += own
            at = at[:, new:][real]
            before, target = known[line[at]], known[line[at + 1]]
            value = _log_chances(choices, found[real], model.classes[target]) + _log_shares(model, before, target)
            sums += np.bincount(np.repeat(k, real.sum(axis=1)), value, len(texts))
    return sums / np.log(10)
