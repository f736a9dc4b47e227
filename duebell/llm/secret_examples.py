"""Synthetic training data for teams that have not yet labelled any findings of their own.

All values are randomly generated; none is a real credential.
"""

from __future__ import annotations

import base64
import random
import string
import textwrap
import uuid
from collections.abc import Sequence, Set

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duebell.llm.documents import WORD_TOKENIZER, tokenizer_file
from duebell.llm.secret_candidates import (
    ISSUER_PREFIXES,
    PEM_HEADER_PREFIX,
    find_candidates,
)
from duebell.llm.secret_scan import SecretForest, load_dictionary, train_secret_forest
from duebell.storage.location import PathLike

NUM_EXAMPLES = 8000

SECRET_NAMES = (
    "access_token api_key apiKey auth-token client_secret credentials DB_PASSWORD key passphrase "
    "password private_key pwd secret SECRET_KEY token"
).split()
BENIGN_NAMES = (
    "build cache_key checksum commit digest etag file id image order public_key request_id "
    "revision sha256 sort_key trace uuid"
).split()
KEY_BLOCK_LABELS = ("PRIVATE KEY", "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK")
KEY_BLOCK_FIELDS = ("Proc-Type: 4,ENCRYPTED", "Comment: exported signing key")
ASSIGNMENT_TEMPLATES = ('{} = "{}"', "{}={}", "{}: {}", '"{}": "{}",', "export {}='{}'")
PROSE_TEMPLATES = ("the {} is {}", "{} {}", "| {} | {} |", "--{} {}")
CONFIG_PATHS = (".env", "config/prod.yaml", "deploy/secrets.tf", "app/settings.py")
SAMPLE_PATHS = (
    "README.md",
    "docs/setup.rst",
    "tests/fixtures/user.json",
    "package.lock",
)
NEUTRAL_PATHS = ("", "src/client.js", "forum", "notes.txt")
PLACEHOLDERS = (
    "<your-token>",
    "${API_KEY}",
    "$PASSWORD",
    "xxxxxxxxxxxx",
    "changeme",
    "********",
)

_ALPHANUMERIC = string.ascii_letters + string.digits


def starter_forest(
    spark: SparkSession, tokenizer_path: PathLike | None = None
) -> SecretForest:
    """Train a forest on synthetic findings, using a tokenizer's vocabulary as the dictionary."""
    dictionary = load_dictionary(tokenizer_path or tokenizer_file(WORD_TOKENIZER))
    return train_secret_forest(
        generate_synthetic_findings(spark, dictionary), dictionary
    )


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Set[str], num_snippets: int = NUM_EXAMPLES
) -> DataFrame:
    """Return labelled candidates from ``num_snippets`` snippets, half of which contain a secret.

    The columns are ``value``, ``before``, ``after``, ``path`` and ``is_secret``.
    """
    generator = _SnippetGenerator(sorted(dictionary))
    rows = []
    for i in range(num_snippets):
        is_secret = i % 2 == 0
        secret_value, snippet = (
            generator.secret() if is_secret else ("", generator.look_alike())
        )
        likely_paths = CONFIG_PATHS if is_secret else SAMPLE_PATHS
        path = generator.pick(
            *3 * NEUTRAL_PATHS, *CONFIG_PATHS, *SAMPLE_PATHS, *likely_paths
        )
        for _, _, finding in find_candidates(
            f"{generator.words(' ')} {snippet} {generator.words(' ')}", path
        ):
            rows.append(
                {**finding._asdict(), "is_secret": finding.value in secret_value}
            )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _SnippetGenerator:
    """Deterministic generator of ``(secret, snippet)`` pairs and benign snippets."""

    def __init__(self, dictionary: Sequence[str]) -> None:
        self._dictionary = dictionary
        self._random = random.Random(0)

    def secret(self) -> tuple[str, str]:
        issuer_token = self.pick(*ISSUER_PREFIXES) + self._noise()
        key_block = self._key_block()
        random_token = self._noise()
        password = self._password()
        return self.pick(
            (
                issuer_token,
                self.pick(
                    issuer_token, self._named(issuer_token, SECRET_NAMES + BENIGN_NAMES)
                ),
            ),
            (key_block, key_block),
            (random_token, self._named(random_token, SECRET_NAMES)),
            (
                random_token,
                self._named(
                    random_token, SECRET_NAMES, ASSIGNMENT_TEMPLATES + PROSE_TEMPLATES
                ),
            ),
            (
                random_token,
                f"Authorization: {self.pick('Basic', 'Bearer')} {random_token}",
            ),
            (password, self._named(password, SECRET_NAMES)),
            (password, f"postgres://{self._word()}:{password}@{self._word()}.invalid"),
        )

    def look_alike(self) -> str:
        random_token = self._noise()
        placeholder = self.pick(
            *PLACEHOLDERS, self._word(), self.words("_"), self.words(".") + "()"
        )
        benign_value = self.pick(
            self._file_name(),
            f"{self._file_name()}/{self._file_name()}",
            self.words(" ").title().replace(" ", ""),
            self._letters(string.digits, 16, 24),
            self._encoded(900),
            "".join(map(chr, range(ord("a"), ord("q")))) + string.digits,
        )
        return self.pick(
            random_token,
            self._named(
                random_token, BENIGN_NAMES, ASSIGNMENT_TEMPLATES + PROSE_TEMPLATES
            ),
            f"{self.pick(*SECRET_NAMES)} of {self._named(random_token, BENIGN_NAMES)}",
            self.pick(benign_value, self._named(benign_value, [self._word()])),
            f"{self.pick(*SECRET_NAMES)} {self.words(' ')} {benign_value}",
            self._named(self._password(), ["bypass", "compass", "hotkey", "monkey"]),
            self._named(placeholder, SECRET_NAMES),
            self._named(
                placeholder, SECRET_NAMES, [*ASSIGNMENT_TEMPLATES, "ftp://{}:{}@host"]
            ),
        )

    def pick[Choice](self, *choices: Choice) -> Choice:
        return self._random.choice(choices)

    def words(self, separator: str) -> str:
        return separator.join(self._word() for _ in range(self._random.randint(2, 5)))

    def _word(self) -> str:
        return self._random.choice(self._dictionary)

    def _named(
        self,
        value: str,
        names: Sequence[str],
        templates: Sequence[str] = ASSIGNMENT_TEMPLATES,
    ) -> str:
        return self.pick(*templates).format(self.pick(*names), value)

    def _letters(self, alphabet: str, least: int, most: int) -> str:
        return "".join(
            self._random.choices(alphabet, k=self._random.randint(least, most))
        )

    def _encoded(self, most: int, least: int = 18) -> str:
        return base64.b64encode(
            self._random.randbytes(self._random.randint(least, most))
        ).decode()

    def _key_block(self) -> str:
        label = self.pick(*KEY_BLOCK_LABELS)
        lines = [
            f"{PEM_HEADER_PREFIX}{label}-----",
            *self.pick([], [self.pick(*KEY_BLOCK_FIELDS), ""]),
            *textwrap.wrap(self._encoded(600, least=32), 64),
            *self.pick([], [f"-----END {label}-----"]),
        ]
        return self.pick("\n", r"\n").join(lines)

    def _file_name(self) -> str:
        words = self.pick(str.lower, str.lower, str.title, str.upper)(
            self.words(" ")
        ).split()
        parts = words + [
            self._letters(string.digits, 1, 8) for _ in range(self.pick(1, 2))
        ]
        return self.pick(*"_-").join(self._random.sample(parts, len(parts)))

    def _noise(self) -> str:
        hex_token = self._random.randbytes(self.pick(10, 16, 20, 32)).hex()
        alnum_token = self._letters(_ALPHANUMERIC, 16, 48)
        uuid_token = str(uuid.UUID(int=self._random.getrandbits(128)))
        base_token = self.pick(hex_token, alnum_token)
        return self.pick(
            hex_token, alnum_token, base_token.upper(), uuid_token, self._encoded(48)
        )

    def _password(self) -> str:
        word_password = f"{self._word().title()}{self._random.randrange(10_000)}{self.pick('', *'!#?')}"
        return self.pick(
            word_password,
            word_password.lower(),
            self._letters(_ALPHANUMERIC + "!#%&*", 8, 24),
        )
