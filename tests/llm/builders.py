"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    """Split text into words, lowercasing only ASCII letters."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def random_words(rng: random.Random, n_words: int, n_distinct: int = 5000) -> list[str]:
    """Sample words from a long-tailed frequency distribution."""
    syllables = ["ka", "lo", "mé", "nu", "ri", "sa", "to", "vi", "we", "ßu"]
    word_ids = (int(n_distinct ** rng.random()) for _ in range(n_words))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def random_prose(rng: random.Random, n_sentences: int) -> str:
    """Generate capitalized sentences with full stops and occasional newlines."""
    sentences = (
        " ".join(random_words(rng, rng.randint(4, 16))) for _ in range(n_sentences)
    )
    return "".join(
        sentence.capitalize() + rng.choice([". ", ". ", ".\n"])
        for sentence in sentences
    )


def random_junk_text(rng: random.Random) -> str:
    """Generate low-quality text: all caps, a navigation menu, symbol spam or a repeated phrase."""
    words = random_words(rng, rng.randint(40, 200))
    return rng.choice(
        [
            "!! ".join(words).upper(),
            " | ".join(words),
            "$$$ ".join(words),
            " ".join(words[:4] * 30),
        ]
    )


def get_physical_plan(df) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
