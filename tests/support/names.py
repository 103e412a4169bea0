"""Generators for synthetic company names and misspelled variants."""

import random
from itertools import product

import pyarrow as pa

ALPHABETS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ0123-", "ABC"]


def generate_name(rng: random.Random, alphabet: str) -> str:
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 11)))
        for _ in range(rng.choice([1, 1, 2, 2, 3, 5]))
    ]
    return " ".join(words)


def perturb_name(rng: random.Random, name: str, alphabet: str) -> str:
    """Apply random typos, reordering, repetition, truncation or padding so a name scores near the match threshold."""
    for _ in range(rng.randint(1, 3)):
        words = name.split()
        pos = rng.randrange(len(name))
        other_name = generate_name(rng, alphabet)
        perturbed = rng.choice(
            [
                name[:pos]
                + rng.choice(alphabet + " ")
                + name[pos + rng.randint(0, 1) :],
                "".join(char for char in name if rng.random() > 0.15),
                "".join(
                    char + rng.choice(alphabet) * (rng.random() < 0.2) for char in name
                ),
                " ".join(rng.sample(words, len(words))),
                " ".join(words + [rng.choice(words)] * rng.randint(1, 3)),
                " ".join(sorted(words, key=len)[1:] + other_name.split()[:1]),
                " ".join(reversed(" ".join(sorted(words))[2:-2].split())),
                name[pos:] + other_name,
                other_name + name + other_name,
                name[pos : pos + rng.randint(1, 20)],
            ]
        )
        name = " ".join(perturbed.split()) or name
    return name


def generate_near_threshold_names(
    alphabet: str, masters: int, wanted: int
) -> tuple[list[str], list[tuple[int, str]]]:
    rng = random.Random(alphabet)
    master_names = [generate_name(rng, alphabet) for _ in range(masters)]
    master_names += [
        perturb_name(rng, name, alphabet) for name in master_names[: masters // 4]
    ] + master_names[:5]
    return [
        perturb_name(rng, rng.choice(master_names), alphabet) for _ in range(wanted)
    ], list(enumerate(master_names))


def generate_company_names(spark, num_names: int, num_queries: int) -> tuple:
    """Generate similar master names, about a third sharing one prefix, and query names with one to four typos."""
    rng = random.Random(num_names)
    syllables = [
        "".join(pair) for pair in product("BCDFGLMPRST", ["A", "E", "I", "OU"])
    ]

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    def add_typos(name: str, num_typos: int) -> str:
        for _ in range(num_typos):
            pos = rng.randrange(len(name) - 1)
            char = rng.choice("ABCDEFGILMOPRSTU")
            first, second = name[pos : pos + 2]
            typo = rng.choice(
                [second, char + second, second + first, first + char + second]
            )
            name = name[:pos] + typo + name[pos + 2 :]
        return " ".join(name.split())

    prefixes = ["GROUPE ALPHA AGENCE"] * 2 + ["ATELIERS", None, None, None]
    master_names = [
        f"{rng.choice(prefixes) or generate_word()} {generate_word()}"
        for _ in range(num_names)
    ]
    query_names = [
        add_typos(name, 1 + index % 4)
        for index, name in enumerate(rng.sample(master_names, num_queries))
    ]
    tables = pa.table({"name": query_names}), pa.table(
        {"id": range(num_names), "name": master_names}
    )
    return query_names, master_names, *map(spark.createDataFrame, tables)
