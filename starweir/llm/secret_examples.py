"""Synthetic examples for training the secret tagger on an unlabelled corpus.

Corpus passages provide examples of ordinary text. Real secrets are too rare and too similar to train on, so the
passages are augmented with randomly generated secrets and with non-secret values that resemble them (hard negatives).
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from starweir.llm.secret_tagger import TrainingExample

# In the templates below, <a:8-12> expands to 8 to 12 random characters from alphabet a, and <word> to a corpus word.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
    "c": string.ascii_uppercase + string.digits,
    "l": string.ascii_lowercase + string.digits,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "d": string.digits,
    "p": "!#$%&*",
}
# Standalone secrets are recognizable by format alone; contextual secrets need a preceding key name.
_STANDALONE_SECRET_TEMPLATES = (
    "<a:24-64>",
    "<b:32-64>",
    "<u:28-48>",
    "<l:2-4>_<a:24-40>",
    "<l:2-4>-<d:10-12>-<a:24-32>",
    "<u:20-36>.<u:30-80>.<u:43-43>",
)
_CONTEXTUAL_SECRET_TEMPLATES = (
    "<a:8-20>",
    "<x:16-64>",
    "<X:16-64>",
    "<c:16-32>",
    "<l:12-40>",
    "<a:5-9><p:1-1><a:5-9>",
)
_SECRET_NAMES = (
    "password Passphrase pwd DB_PASSWORD client_secret token access_token apiKey PRIVATE_KEY x-api-key "
    "credentials auth key"
).split()
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name}={value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    "{name}='{value}'",
)
_MENTION_TEMPLATES = ("{name} {value}", "{name} is {value}")
_SECRET_PHRASE_TEMPLATES = (
    *_ASSIGNMENT_TEMPLATES,
    *_MENTION_TEMPLATES,
    "--{name} {value}",
    "Authorization: Bearer {value}",
    "<word>://<word>:{value}@<word>.example",
)
_NON_SECRET_NAMES = (
    "commit sha256 checksum request_id id etag build order <word> <word>_<word>".split()
)
_NON_SECRET_TEMPLATES = (
    "<word>",
    "<word><word><word><word>",
    "<word><Word><Word>",
    "<WORD>_<WORD>",
    "<word><d:1-3>",
    "<d:1-19>",
    "<x:7-12>",
    "<x:8-8>-<x:4-4>-<x:4-4>-<x:4-4>-<x:12-12>",
    "<d:1-3>.<d:1-3>.<d:1-3>.<d:1-3>",
    "<d:4-4>-<d:2-2>-<d:2-2>T<d:2-2>:<d:2-2>:<d:2-2>Z",
    "+<d:1-2> (<d:3-3>) <d:3-3>-<d:4-4>",
    "<word>.<d:1-3>@<word><d:0-1>.example.org",
    "https://<word>.example/<word>/<Word>-<word>-<d:1-6>",
    "/<word>/<word>_<word>/v<d:1-1>/<Word>.txt",
)
_PLACEHOLDER = re.compile(r"<(\w+)(?::(\d+)-(\d+))?>")
_FALLBACK_WORDS = (
    "the",
    "service",
    "north",
    "report",
    "with",
    "garden",
    "internationalization",
)


def augment(
    passages: Sequence[TrainingExample], n_examples: int, seed: int = 0
) -> list[TrainingExample]:
    """Generate `n_examples` deterministic examples: passages with synthetic phrases, and occasional config files."""
    rng = random.Random(seed)
    words = [
        word for passage in passages for word in passage.text.split() if word.isalpha()
    ] or _FALLBACK_WORDS
    generator = _PhraseGenerator(rng, words)
    examples = []
    for i in range(n_examples):
        if i % 8 == 0:
            examples.append(
                _concat_examples([generator.phrase() for _ in range(6)], "\n")
            )
            continue
        prose = (
            passages[i % len(passages)]
            if passages
            else TrainingExample(" ".join(rng.choices(words, k=8)), [])
        )
        parts = [
            prose,
            TrainingExample(" ".join(rng.choices(words, k=6)), []),
            generator.phrase(),
            generator.phrase(),
        ]
        rng.shuffle(parts)
        examples.append(_concat_examples(parts, " "))
    return examples


class _PhraseGenerator:
    def __init__(self, rng: random.Random, words: Sequence[str]):
        self.rng, self.words = rng, words

    def phrase(self) -> TrainingExample:
        choice, draw = self.rng.choice, self.rng.random()
        if draw < 0.3:
            value = choice(_STANDALONE_SECRET_TEMPLATES + _CONTEXTUAL_SECRET_TEMPLATES)
            return self._render(
                choice(_SECRET_PHRASE_TEMPLATES),
                choice(_SECRET_NAMES),
                value,
                is_secret=True,
            )
        if draw < 0.4:
            return self._render(
                "{value}", "", choice(_STANDALONE_SECRET_TEMPLATES), is_secret=True
            )
        if draw < 0.5:
            return self._render(
                choice(_MENTION_TEMPLATES), choice(_SECRET_NAMES), "<word>"
            )
        template = choice(_ASSIGNMENT_TEMPLATES) if draw < 0.7 else "{value}"
        return self._render(
            template, choice(_NON_SECRET_NAMES), choice(_NON_SECRET_TEMPLATES)
        )

    def _render(
        self, template: str, name: str, value: str, is_secret: bool = False
    ) -> TrainingExample:
        prefix, suffix = template.replace("{name}", name).split("{value}")
        prefix, value, suffix = (
            _PLACEHOLDER.sub(self._fill, part) for part in (prefix, value, suffix)
        )
        return TrainingExample(
            prefix + value + suffix,
            [(len(prefix), len(prefix) + len(value))] if is_secret else [],
        )

    def _fill(self, placeholder: re.Match) -> str:
        kind, min_length, max_length = placeholder.groups()
        if min_length is None:
            return {"word": str.lower, "Word": str.capitalize, "WORD": str.upper}[kind](
                self.rng.choice(self.words)
            )
        return "".join(
            self.rng.choices(
                _ALPHABETS[kind], k=self.rng.randint(int(min_length), int(max_length))
            )
        )


def _concat_examples(
    parts: Sequence[TrainingExample], separator: str
) -> TrainingExample:
    text, spans = "", []
    for part in parts:
        spans.extend((len(text) + start, len(text) + end) for start, end in part.spans)
        text += part.text + separator
    return TrainingExample(text, spans)
