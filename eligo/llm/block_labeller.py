"""A bidirectional LSTM in numpy that labels the blocks of a page as article or not.

It is trained on pages composed here from usual page parts in varying markup,
so it needs no labelled pages and is the same in every run.
"""

from __future__ import annotations

import html
from dataclasses import dataclass

import numpy as np

from eligo.llm.page_blocks import Block, blocks

PATH_SIZE, WORD_SIZE = 96, 64    # hashed features of a block's path and of its words
HIDDEN = 12                      # cells in each direction
TRAINING_PAGES = 600
EPOCHS = 12


def _bucket(word: str, size: int) -> int:
    value = 2166136261
    for byte in word.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) % size


_buckets: dict[tuple[str, int], int] = {}


def features(found: list[Block]) -> np.ndarray:
    """One row per block: hashed path, hashed words of its ends, shares of those between, and measures of its text."""
    x = np.zeros((len(found), PATH_SIZE + 2 * WORD_SIZE + 6), np.float32)
    for i, block in enumerate(found):
        words = block.text.split(" ")
        marked = [(w, PATH_SIZE) for w in block.path]
        marked += [(w.lower().strip(".,:;!?"), WORD_SIZE) for w in words]
        for at, key in enumerate(marked, -len(block.path)):
            place = _buckets.get(key)
            if place is None:
                place = _bucket(*key)
                if len(_buckets) < 100_000:
                    _buckets[key] = place
            if key[1] == PATH_SIZE:
                x[i, place] = 1
                continue
            if at < 6 or at >= len(words) - 6:
                x[i, PATH_SIZE + place] = 1
            else:
                x[i, PATH_SIZE + WORD_SIZE + place] += 1
        x[i, PATH_SIZE: PATH_SIZE + WORD_SIZE] /= max(4, min(len(words), 12))
        x[i, PATH_SIZE + WORD_SIZE: PATH_SIZE + 2 * WORD_SIZE] /= max(4, len(words) - 12)
        x[i, -6:] = (min(len(words), 100) / 25, block.linked, block.text[-1] in ".!?\"”»", i / max(1, len(found) - 1), 1,
                     len(words) < 5)
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    weights: dict[str, np.ndarray]

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Outputs of one direction for inputs (steps, pages, features), and what the gradient needs."""
        w, u, b = (self.weights[f"{side}_{n}"] for n in "wub")
        steps, pages = x.shape[:2]
        fed = (x.reshape(steps * pages, -1) @ w + b).reshape(steps, pages, -1)
        h = c = np.zeros((pages, HIDDEN), np.float32)
        out, kept = np.empty((steps, pages, HIDDEN), np.float32), []
        for t in range(steps):
            z = fed[t] + h @ u
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN: 2 * HIDDEN], gates[:, 2 * HIDDEN:]
            before, c = c, f * c + i * new
            kept.append((h, before, c, i, f, o, new))
            h = o * np.tanh(c)
            out[t] = h
        return out, kept

    def _back(self, x: np.ndarray, side: str, kept: list, grad: np.ndarray) -> dict[str, np.ndarray]:
        u = self.weights[f"{side}_u"]
        steps, pages = x.shape[:2]
        dz = np.empty((steps, pages, 4 * HIDDEN), np.float32)
        du, dh, dc = np.zeros_like(u), np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
        for t in range(steps - 1, -1, -1):
            h, before, c, i, f, o, new = kept[t]
            dh, tanh_c = dh + grad[t], np.tanh(c)
            dc = dc + dh * o * (1 - tanh_c**2)
            dz[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o),
                                    dc * i * (1 - new**2)], axis=1)
            du += h.T @ dz[t]
            dh, dc = dz[t] @ u.T, dc * f
        flat = dz.reshape(steps * pages, -1)
        return {f"{side}_w": x.reshape(steps * pages, -1).T @ flat, f"{side}_u": du, f"{side}_b": flat.sum(axis=0)}

    def scores(self, x: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """Probability that each block is article text; ``backward`` holds every page's blocks reversed.

        Pages are padded at their end in both, so padding never precedes a block.
        """
        return _sigmoid(np.concatenate([self._run(x, "right")[0], backward], axis=2) @ self.weights["out"] + self.weights["bias"])

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        labels = [np.zeros(len(page), bool) for page in pages]
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        at = 0
        while at < len(order):
            stop = at + 1  # pages of like length together, some 4,000 blocks at once
            while stop < len(order) and len(pages[order[stop]]) * (stop - at + 1) <= 4000:
                stop += 1
            batch, at = order[at:stop], stop
            x, flip = padded([features(pages[i]) for i in batch])
            left = np.take_along_axis(self._run(np.take_along_axis(x, flip, 0), "left")[0], flip, 0)
            scores = self.scores(x, left)
            for column, i in enumerate(batch):
                labels[i] = scores[: len(pages[i]), column] >= 0.5
        return labels


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, (steps, pages, features), and the order that reverses each page."""
    steps = max(map(len, rows))
    x = np.zeros((steps, len(rows), rows[0].shape[1]), np.float32)
    flip = np.tile(np.arange(steps)[:, None, None], (1, len(rows), 1))
    for i, row in enumerate(rows):
        x[: len(row), i] = row
        flip[: len(row), i, 0] = np.arange(len(row))[::-1]
    return x, flip


def train(pages: int = TRAINING_PAGES, epochs: int = EPOCHS) -> Labeller:
    """Train on composed pages with Adam; equal arguments give equal weights."""
    rng = np.random.default_rng(17)
    examples = [composed_page(rng) for _ in range(pages)]
    data = []
    for page, main in examples:
        found = blocks(page)
        if found:
            data.append((features(found), np.array([b.text in main for b in found], np.float32)))
    size = data[0][0].shape[1]
    draw = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
    weights = {f"{side}_{name}": draw(*shape) for side in ("right", "left")
               for name, shape in (("w", (size, 4 * HIDDEN)), ("u", (HIDDEN, 4 * HIDDEN)), ("b", (4 * HIDDEN,)))}
    weights |= {"out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    model = Labeller(weights)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        rate = 0.02 * (1 - epoch / epochs)
        data.sort(key=lambda d: len(d[0]))
        groups = [data[i: i + 20] for i in range(0, len(data), 20)]
        for g in rng.permutation(len(groups)):
            x, flip = padded([f for f, _ in groups[g]])
            y, real = np.zeros(x.shape[:2], np.float32), np.zeros(x.shape[:2], np.float32)
            for i, (_, label) in enumerate(groups[g]):
                y[: len(label), i], real[: len(label), i] = label, 1
            keep = rng.random(x.shape[2]) > 0.15  # hides some features, so that none is needed alone
            x = x * keep
            turned = np.take_along_axis(x, flip, 0)
            right, kept_right = model._run(x, "right")
            left, kept_left = model._run(turned, "left")
            both = np.concatenate([right, np.take_along_axis(left, flip, 0)], axis=2)
            error = (_sigmoid(both @ weights["out"] + weights["bias"]) - y) * real / real.sum()
            spread = error[..., None] * weights["out"]
            grads = {"out": (both * error[..., None]).sum(axis=(0, 1)), "bias": error.sum(keepdims=True)[0]}
            grads |= model._back(x, "right", kept_right, spread[..., :HIDDEN])
            grads |= model._back(turned, "left", kept_left, np.take_along_axis(spread[..., HIDDEN:], flip, 0))
            step += 1
            for k, grad in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.99 * square[k] + 0.01 * grad**2
                weights[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model


#: Words of page parts that are no article.
_CHROME = {
    "menu": "home about contact news products services login search sitemap blog shop help language english deutsch",
    "footer": "copyright © all rights reserved privacy policy terms of use imprint contact impressum mentions légales",
    "notice": "we use cookies to improve your experience accept all settings this site consent close datenschutz",
    "advert": "advertisement sponsored buy now sale offer discount free shipping order today anzeige publicité",
    "form": "your name email address subscribe newsletter send submit password sign up message search",
    "sidebar": "related articles most read popular tags categories archive recent posts share follow us more",
    "comments": "comments reply says thanks great post agree wrote ago report like login to leave a comment",
}
#: Elements and names that usually hold each part.
_WRAPPERS = {
    "menu": ("nav", "header", "div class=menu", "div class=navbar", "ul class=nav-links", "div id=header", "div role=navigation"),
    "footer": ("footer", "div class=footer", "div id=site-footer", "div class=copyright", "div role=contentinfo"),
    "notice": ("div class=cookie-banner", "div id=consent", "div class=notice", "aside class=notice", "div role=alert", "div class=popup"),
    "advert": ("div class=ad", "div class=ads", "div id=advert", "aside class=sponsored", "div class=banner", "section class=promo"),
    "form": ("form", "form class=newsletter", "div class=subscribe", "form id=search", "div class=signup"),
    "sidebar": ("aside", "div class=sidebar", "aside class=related", "div id=secondary", "div class=widget", "section class=share"),
    "comments": ("section class=comments", "div id=comments", "ol class=comment-list", "div class=comment", "section id=discussion"),
    "article": ("article", "main", "div class=content", "div class=post", "div id=main", "div class=entry-content", "section class=story",
                "article class=post", "div class=article-body", "div role=main", "div class=text"),
}


def composed_page(rng: np.random.Generator) -> tuple[str, set[str]]:
    """A page of usual parts around an article, and the texts of the article's blocks."""
    syllables = "an ba ce di en fo ga hi in jo ka le mo ne or pa que ri st tu un ve wa xi yo zu th er é ü ó ß".split()

    def prose(words: int) -> str:
        made = ["".join(rng.choice(syllables, rng.integers(1, 5))) for _ in range(words)]
        for i in range(0, words, 9):
            made[i] = made[i].capitalize()
            made[i - 1] += "." if rng.random() < 0.8 else rng.choice([",", " |", "***", "!!"])
        return " ".join(" ".join(made).split())

    def wrapped(part: str, inner: str) -> str:
        name, _, attribute = str(rng.choice(_WRAPPERS[part])).partition(" ")
        key, _, value = attribute.partition("=")
        return f"<{name}{f' {key}=\"{value}\"' if key else ''}>{inner}</{name}>"

    def chrome(part: str) -> str:
        words = _CHROME[part].split()
        items = []
        for _ in range(rng.integers(1, 8) if part in ("menu", "sidebar", "comments") else rng.integers(1, 3)):
            own = " ".join(rng.choice(words, rng.integers(1, 6)))
            # these parts hold ordinary prose as well
            items.append(own if rng.random() < 0.45 else prose(int(rng.integers(1, 40 if part in ("comments", "advert", "sidebar") else 9))))
        if part == "menu" or rng.random() < 0.3:
            items = [f'<a href="/{i}">{html.escape(x)}</a>' for i, x in enumerate(items)]
            return wrapped(part, "<ul><li>" + "</li><li>".join(items) + "</li></ul>" if rng.random() < 0.8 else " ".join(items))
        tag = str(rng.choice(["p", "div", "li", "span"]))
        return wrapped(part, "".join(f"<{tag}>{html.escape(x)}</{tag}>" for x in items) if rng.random() < 0.6 else html.escape(" ".join(items)))

    main, body = set(), []
    if rng.random() < 0.85:
        title = prose(int(rng.integers(1, 12)))
        main.add(title)
        heading = f"<h1>{html.escape(title)}</h1>"
        body.append(f"<header>{heading}</header>" if rng.random() < 0.15 else heading)
    for _ in range(rng.choice([1, 2, 4, 8, 16, 30])):
        text = prose(int(rng.choice([1, 2, 4, 12, 40, 90])))
        main.add(text)
        style = rng.random()
        safe = html.escape(text)
        body.append(f"<p>{safe}</p>" if style < 0.7 else f"<p><b>{safe}<br>" if style < 0.78 else f"<h2>{safe}</h2>" if style < 0.84
                    else f"<ul><li>{safe}</li></ul>" if style < 0.9 else f"<blockquote>{safe}</blockquote>" if style < 0.95 else f"<div>{safe}</div>")
        if rng.random() < 0.04:
            body.append(chrome("advert"))
    before = [chrome(p) for p in ("menu", "notice", "advert", "form", "sidebar") if rng.random() < (0.85 if p == "menu" else 0.25)]
    after = [chrome(p) for p in ("comments", "sidebar", "advert", "form", "notice", "footer") if rng.random() < (0.85 if p == "footer" else 0.3)]
    page = "<html><body>" + "".join([*before, wrapped("article", "".join(body)), *after]) + "</body></html>"
    return page, main
