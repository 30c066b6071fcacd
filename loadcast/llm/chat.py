"""Chat transcripts as training text with a loss mask aligned to tokens.

A conversation is rendered whole: every turn is a start mark, the role, a mark
before the text, the text and an end mark. Marks inside roles or texts are
escaped with a sign that :func:`unescaped` takes out again. The marks are tokens
of their own, so that no token crosses the edge of a text. The rendered
conversation is encoded once, with the offsets of its tokens, and a binary
search of each token's start among the starts of the assistant's texts tells
whether the token counts for the loss.

Defined results: turns are in order of turn (NULL first), then role, then text;
repeated rows are turns of their own; a NULL role or text counts as empty; NULL
is a conversation of its own; no rows give no conversations.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"
_CHARS_AT_ONCE = 1_000_000
FORMATTED = "conv_id long, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"


def escaped(text: str) -> str:
    """Every ``<|`` gets a tilde inside, and what already has tildes there gets one more."""
    return re.sub(r"<(~*)\|", r"<~\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<~(~*)\|", r"<\1|", text)


def rendered(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The conversation's text and the (start, end) of each assistant text in it, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        if role == ASSISTANT:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, dtype=np.int64).reshape(-1, 2)


def loss_mask(starts: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token, by its start, lies in one of the sorted spans."""
    if not len(spans):
        return np.zeros(len(starts), dtype=bool)
    place = np.searchsorted(spans[:, 0], starts, side="right") - 1
    return (place >= 0) & (starts < spans[np.maximum(place, 0), 1])


@cache
def _tokenizer(path: str):
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(m, normalized=False, special=True) for m in (TURN, TEXT, END)])
    return tokenizer


def formatted(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conversation: its text, token ids, their offsets in characters and the loss mask.

    ``conversations`` has conv_id, turn, role and text; ``tokenizer`` is the path of a tokenizer file.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def encode(batches):
        names = ["conv_id", "formatted", "ids", "starts", "ends", "loss"]
        for batch in batches:
            rows, chars = [], 0
            for conv_id, turns in zip(batch["conv_id"], batch["turns"], strict=True):
                text, spans = rendered([(t["role"], t["text"]) for t in turns])
                coded = _tokenizer(tokenizer).encode(text, add_special_tokens=False)
                offsets = np.array(coded.offsets, dtype=np.int32).reshape(-1, 2)
                rows.append((conv_id, text, coded.ids, offsets[:, 0], offsets[:, 1], loss_mask(offsets[:, 0], spans)))
                chars += len(text)
                if chars >= _CHARS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
                    rows, chars = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})

    return whole.mapInPandas(encode, FORMATTED)


def turns_of(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a rendered conversation."""
    turns = (t.split(TEXT) for t in text.removeprefix(TURN).removesuffix(END).split(END + TURN))
    return [(unescaped(role), unescaped(body)) for role, body in turns]


def texts_under_loss(text: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """What the masked tokens cover, in one piece per run of tokens."""
    starts, ends = starts[loss], ends[loss]
    if not len(starts):
        return []
    new = np.concatenate([[True], starts[1:] > np.maximum.accumulate(ends)[:-1]])
    firsts, lasts = starts[new], np.maximum.accumulate(ends)[np.append(np.nonzero(new)[0][1:], len(ends)) - 1]
    return [unescaped(text[a:b]) for a, b in zip(firsts, lasts, strict=True)]


def digests(chats: DataFrame) -> DataFrame:
    """Per formatted conversation, hashes of what its text and mask give back, to compare with the input."""

    def read(batches):
        for batch in batches:
            rows = []
            for c in batch.itertuples():
                turns = turns_of(c.formatted)
                learned = "".join(texts_under_loss(c.formatted, *(np.asarray(x) for x in (c.starts, c.ends, c.loss))))
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                digest = [hashlib.sha256(x.encode()).hexdigest() for x in (told, learned)]
                rows.append((c.conv_id, len(turns), digest[0], len(learned), digest[1], len(c.formatted)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})

    return chats.mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
