"""Helpers for generating synthetic text and loading the sample corpus as pandas DataFrames."""

import random

import pandas as pd

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "12 34 !!",
    "It's  two   spaces\n\n and 'LL tabs\t\tend ",
    "Ünï çödé no break　 日本語 🚰👩‍🔧 é",
    "nul\x00 bell\x07 \x1c\x1f\x85 \r\n\x0b\x0c",
    '<|endoftext|> \\ $1 "quoted"',
]

# Syllables of three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to mi no ra shi".split(),
    "el": "el en er und sch ein ich ber ung".split(),
    "ou": "ou eau oi le qué ment è vi aux".split(),
}


def generate_text(language, n_words, seed=0):
    rng = random.Random(f"{language} {seed}")
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def sample(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")
