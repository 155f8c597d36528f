"""Synthetic findings for training a secret scanner before reviewed findings are available.

Real credentials cannot be shipped, so positive examples are random strings in publicly documented
formats. Negative examples mimic common scanner false positives. None are valid credentials.
"""

import random
import string
import uuid

ALPHANUMERIC = string.ascii_letters + string.digits
BASE64 = ALPHANUMERIC + "+/"
HEX = "0123456789abcdef"

# (prefix, alphabet, length) of tokens that are identifiable by format alone.
TOKEN_FORMATS = [
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase + "234567", 16),
    ("AIza", ALPHANUMERIC + "_-", 35),
    ("eyJhbGciOiJIUzI1NiJ9.eyJ", ALPHANUMERIC + "_-.", 60),
    ("ghp_", ALPHANUMERIC, 36),
    ("gho_", ALPHANUMERIC, 36),
    ("glpat-", ALPHANUMERIC, 20),
    ("hf_", string.ascii_letters, 34),
    ("npm_", ALPHANUMERIC, 36),
    ("sk_live_", ALPHANUMERIC, 24),
    ("sk-", ALPHANUMERIC, 48),
    ("xoxb-", ALPHANUMERIC + "-", 44),
]

# Config key names for secret and non-secret values.
SECRET_NAMES = (
    "password pwd pass secret token api_key access_key private_key auth credential"
)
NON_SECRET_NAMES = (
    "id commit sha256 checksum etag version request_id file name build color"
)
PLACEHOLDERS = (
    "changeme your_key_here YOUR_TOKEN xxxxxxxx ******** REDACTED required example"
)

# Alphabet for random context words. Common letters are repeated to increase their sampling weight.
LETTERS = string.ascii_lowercase + "aaaeeeeeiiiooouunnrrsstt"
ACCENTED_LETTERS = "äçèéñóöü"


def generate_synthetic_findings(
    n_findings: int, seed: int = 0
) -> list[tuple[str, str, str, bool]]:
    """Generate ``(before, candidate, after, is_secret)`` rows, about half of which are secrets."""
    generator = _FindingGenerator(seed)
    return [generator.finding(is_secret=index % 2 == 0) for index in range(n_findings)]


class _FindingGenerator(random.Random):
    def finding(self, is_secret: bool) -> tuple[str, str, str, bool]:
        prefix, value, suffix = self._secret() if is_secret else self._harmless()
        return self._prose() + prefix, value, suffix + self._prose()[::-1], is_secret

    def _secret(self) -> tuple[str, str, str]:
        prefix, alphabet, length = self.choice(TOKEN_FORMATS)
        token = prefix + self._string(alphabet, length, length)
        password = self._string(ALPHANUMERIC + "!#$%&*?", 8, 20)
        options = [
            ("", token, ""),
            self._assigned(f"{SECRET_NAMES} {NON_SECRET_NAMES}", token),
            self._assigned(SECRET_NAMES, self._opaque()),
            self._assigned(SECRET_NAMES, password),
            (f"Authorization: {self.choice(['Bearer', 'Basic'])} ", self._opaque(), ""),
            (f"{self._word()}://{self._word()}:", password, f"@{self._word()}.example"),
        ]
        return self.choices(options, weights=[3, 1, 3, 2, 1, 1])[0]

    def _harmless(self) -> tuple[str, str, str]:
        words = [self._word() for _ in range(self.randint(2, 5))]
        non_secret = self.choice(
            [
                self._string(string.digits, 6, 22),
                self.choice(".-").join(
                    self._string(string.digits, 1, 4) for _ in words
                ),
                self.choice("_-./").join(words),
                self.choice("_-./").join([*words, self._string(string.digits, 1, 4)]),
                f"{''.join(words)}.{self._string(string.digits, 1, 4)}",
                "".join(map(str.title, words)),
                str(uuid.UUID(int=self.getrandbits(128))),
            ]
        )
        non_secret = non_secret.upper() if self.random() < 0.15 else non_secret
        options = [
            ("", self._string(string.digits, 16, 24), ""),
            (
                "",
                non_secret,
                self.choice(["", "", ".", f"@{self._word()}.example.com"]),
            ),
            (f"{self._word()}@", f"{self._word()}{self.randrange(10)}.example.com", ""),
            self._assigned(
                f"{NON_SECRET_NAMES} {' '.join(words)}",
                self.choice([non_secret, *words]),
            ),
            self._assigned(NON_SECRET_NAMES, self._opaque()),
            self._assigned(SECRET_NAMES, self.choice(PLACEHOLDERS.split())),
        ]
        return self.choices(options, weights=[2, 4, 1, 3, 4, 1])[0]

    def _assigned(self, key_names: str, value: str) -> tuple[str, str, str]:
        key = self.choice(["", "", f"{self._word()}_"]) + self.choice(key_names.split())
        key = self.choice([key, key, key.upper(), key.title()])
        quote = self.choice(["", "", '"', "'"])
        return key + self.choice(["=", " = ", ": ", '": ']) + quote, value, quote

    def _opaque(self) -> str:
        return self._string(
            self.choice([ALPHANUMERIC, BASE64, HEX, HEX.upper()]), 16, 64
        )

    def _string(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _word(self, accents: bool = False) -> str:
        word = "".join(
            self.choices(LETTERS + ACCENTED_LETTERS * accents, k=self.randint(2, 9))
        )
        return word.title() if accents and self.random() < 0.15 else word

    def _prose(self) -> str:
        separators = self.choices(
            [" ", " ", " ", ", ", ". ", "\n", " | "], k=self.randint(0, 6)
        )
        return "".join(self._word(accents=True) + separator for separator in separators)
