"""A bidirectional LSTM in numpy that tells main text from page furniture.

Every leaf block is read as a vector of its hashed tag path, its hashed words and three
measures of its text.  One LSTM reads the blocks of a page downwards and another
upwards, so each block is judged with the whole page around it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np

from wattline.llm.html_blocks import PATH_BUCKETS, Block

WORD_BUCKETS = 2048
FEATURES = PATH_BUCKETS + WORD_BUCKETS + 3
FEW_WORDS = 8  # a text of fewer words is judged less by them
INPUT, HIDDEN = 24, 16
BATCH_PAGES = 24
STEP_BLOCKS = 16_384  # blocks whose states are held at once, or one page

Weights = dict[str, np.ndarray]


def block_vector(block: Block) -> np.ndarray:
    words = block.text.lower().split()
    distinct = set(words)
    hashed = np.bincount([crc32(w.encode()) % WORD_BUCKETS for w in distinct], minlength=WORD_BUCKETS)
    measures = (np.log1p(len(words)) / 4, block.linked, block.text[-1] in ".!?:;\"'”»")
    return np.concatenate((block.path, hashed / (len(distinct) + FEW_WORDS), measures)).astype(np.float32)


def first_weights(random: np.random.Generator) -> Weights:
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    weights = {"embed": random.normal(0, 0.1, (FEATURES, INPUT)).astype(np.float32)}
    for way in ("down", "up"):
        weights |= {f"{way}_in": draw(INPUT, 4 * HIDDEN), f"{way}_state": draw(HIDDEN, 4 * HIDDEN)}
        weights[f"{way}_bias"] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)  # remember at first
    return weights | {"out": draw(2 * HIDDEN, 1), "out_bias": np.zeros(1, np.float32)}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def read_through(
    inputs: np.ndarray, there: np.ndarray, weights: Weights, way: str, learning: bool = True
) -> tuple[np.ndarray, list]:
    """States after each step for ``inputs`` (step, page, unit) and, for learning, what the gradient needs.

    ``there`` tells which pages have a block at each step; others keep their state.
    """
    gates_in = inputs @ weights[f"{way}_in"] + weights[f"{way}_bias"]
    state = cell = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states, steps = np.empty((*inputs.shape[:2], HIDDEN), np.float32), []
    order = range(len(inputs)) if way == "down" else range(len(inputs) - 1, -1, -1)
    for t in order:
        gates = gates_in[t] + state @ weights[f"{way}_state"]
        take, keep, give = np.split(sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
        new = np.tanh(gates[:, 3 * HIDDEN :])
        here = there[t][:, None]
        next_cell = np.where(here, keep * cell + take * new, cell)
        shown = np.tanh(next_cell)
        if learning:
            steps.append((t, take, keep, give, new, cell, shown, state))
        cell, state = next_cell, np.where(here, give * shown, state)
        states[t] = state
    return states, steps


def unread(slope: np.ndarray, steps: list, inputs, there, weights: Weights, way: str) -> tuple[Weights, np.ndarray]:
    """Gradients of one reading direction, and of its inputs, from those of its states."""
    grads = {name: np.zeros_like(weights[name]) for name in (f"{way}_in", f"{way}_state", f"{way}_bias")}
    to_inputs = np.zeros_like(inputs)
    to_state = to_cell = np.zeros(slope.shape[1:], np.float32)
    for t, take, keep, give, new, cell, shown, state in reversed(steps):
        here = there[t][:, None]
        out = (to_state + slope[t]) * here
        inner = (to_cell + out * give * (1 - shown**2)) * here
        gates = np.concatenate(
            (
                inner * new * take * (1 - take),
                inner * cell * keep * (1 - keep),
                out * shown * give * (1 - give),
                inner * take * (1 - new**2),
            ),
            axis=1,
        )
        grads[f"{way}_in"] += inputs[t].T @ gates
        grads[f"{way}_state"] += state.T @ gates
        grads[f"{way}_bias"] += gates.sum(axis=0)
        to_inputs[t] = gates @ weights[f"{way}_in"].T
        to_state = gates @ weights[f"{way}_state"].T + np.where(here, 0, to_state + slope[t])
        to_cell = np.where(here, inner * keep, to_cell)
    return grads, to_inputs


def laid_out(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of several pages as (step, page, unit), and where there is one."""
    steps = max(map(len, pages))
    rows = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    for number, page in enumerate(pages):
        rows[: len(page), number] = page
    return rows, np.arange(steps)[:, None] < np.array([len(page) for page in pages])


def gradients(pages: list[np.ndarray], labels: list[np.ndarray], weights: Weights) -> Weights:
    """Gradients of the mean log loss over the blocks of some pages."""
    rows, there = laid_out(pages)
    wanted, _ = laid_out([page[:, None] for page in labels])
    inputs = np.tanh(rows @ weights["embed"])
    down, down_steps = read_through(inputs, there, weights, "down")
    up, up_steps = read_through(inputs, there, weights, "up")
    both = np.concatenate((down, up), axis=2)
    error = (sigmoid(both @ weights["out"] + weights["out_bias"]) - wanted) * there[:, :, None] / there.sum()
    slope = error @ weights["out"].T
    found = {"out": np.tensordot(both, error, ((0, 1), (0, 1))), "out_bias": error.sum(axis=(0, 1))}
    grads, to_inputs = unread(slope[:, :, :HIDDEN], down_steps, inputs, there, weights, "down")
    more, also = unread(slope[:, :, HIDDEN:], up_steps, inputs, there, weights, "up")
    to_embed = (to_inputs + also) * (1 - inputs**2)
    return found | grads | more | {"embed": np.tensordot(rows, to_embed, ((0, 1), (0, 1)))}


def train(pages: list[list[Block]], passes: int = 12, rate: float = 0.02, seed: int = 1) -> Weights:
    """Fit the labeller to pages whose main text is marked, by Adam in batches of like length.

    The rate of learning falls to zero towards the end.
    """
    random = np.random.default_rng(seed)
    weights = first_weights(random)
    pages = sorted(filter(None, pages), key=len)
    vectors = [np.stack([block_vector(b) for b in page]) for page in pages]
    labels = [np.array([b.marked for b in page], np.float32) for page in pages]
    batches = [range(at, min(at + BATCH_PAGES, len(pages))) for at in range(0, len(pages), BATCH_PAGES)]
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    spread = {name: np.zeros_like(w) for name, w in weights.items()}
    step = 0
    for _ in range(passes):
        for number in random.permutation(len(batches)):
            some = batches[number]
            now = rate * (1 - step / (passes * len(batches)))
            step += 1
            for name, slope in gradients([vectors[i] for i in some], [labels[i] for i in some], weights).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.999 * spread[name] + 0.001 * slope**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.999**step)) + 1e-8)
                weights[name] = weights[name] - np.float32(now) * change
    return weights


def embedded(page: list[Block], weights: Weights) -> np.ndarray:
    """Inputs of the LSTMs for one page; wide vectors are held for some blocks at a time."""
    parts = [
        np.tanh(np.stack([block_vector(b) for b in page[at : at + 1024]]) @ weights["embed"])
        for at in range(0, len(page), 1024)
    ]
    return np.concatenate(parts)


def main_text_chances(pages: Sequence[list[Block]], weights: Weights) -> Iterator[np.ndarray]:
    """For every page, the probability of each of its blocks to be main text."""
    order = sorted(range(len(pages)), key=lambda i: len(pages[i]))  # pages of like length go together
    found: dict[int, np.ndarray] = {i: np.zeros(0) for i in order if not pages[i]}
    order = [i for i in order if pages[i]]
    while order:
        some = [order.pop()]
        while order and (len(some) + 1) * len(pages[some[0]]) <= STEP_BLOCKS:
            some.append(order.pop())
        inputs, there = laid_out([embedded(pages[i], weights) for i in some])
        states = [read_through(inputs, there, weights, way, learning=False)[0] for way in ("down", "up")]
        chances = sigmoid(np.concatenate(states, axis=2) @ weights["out"] + weights["out_bias"])[:, :, 0]
        for place, i in enumerate(some):
            found[i] = chances[: len(pages[i]), place]
    return (found[i] for i in range(len(pages)))
