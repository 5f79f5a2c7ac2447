"""Made-up personal data as people also write it, and numbers that are none, to train a tagger on.

Every value is drawn at random; none belongs to anyone.
"""

from __future__ import annotations

import numpy as np

LETTERS = "abcdefghijklmnopqrstuvwxyz"
KEY_NAMES = ("token", "secret", "key", "api_key", "password", "auth", "credential", "access")


class Values:
    """Draws values from one random generator."""

    def __init__(self, draw: np.random.Generator):
        self.draw = draw

    def one_of(self, *options: str) -> str:
        return options[self.draw.integers(len(options))]

    def chars(self, alphabet: str, least: int, most: int | None = None) -> str:
        n = self.draw.integers(least, (most or least) + 1)
        return "".join(alphabet[k] for k in self.draw.integers(0, len(alphabet), n))

    def digits(self, least: int, most: int | None = None) -> str:
        return self.chars("0123456789", least, most)

    def email(self) -> str:
        name = self.chars(LETTERS, 2, 12) + self.one_of("", ".", "_", "-") + self.one_of(self.chars(LETTERS, 2, 12), self.digits(1, 4))
        domain = self.chars(LETTERS, 2, 12) + self.one_of("", "", "-" + self.chars(LETTERS, 2, 10), "." + self.chars(LETTERS, 2, 8), self.digits(1))
        return name + self.one_of(" @ ", "@ ", " @") + domain + "." + self.chars(LETTERS, 2, 3)

    def ip(self) -> str:
        return self.one_of(". ", "-", " . ", ", ").join(str(n) for n in self.draw.integers(0, 256, 4))

    def card(self) -> str:
        digits = self.one_of("3", "4", "5", "6") + self.digits(14)
        doubled = [int(d) * (1 + (k % 2 == 0)) for k, d in enumerate(reversed(digits))]
        digits += str(-sum(d - 9 * (d > 9) for d in doubled) % 10)
        return self.one_of(".", "  ", " - ", "/", "_").join(digits[k: k + 4] for k in range(0, 16, 4))

    def phone(self) -> str:
        area, first, last = self.digits(3), self.digits(3), self.digits(4)
        number = self.one_of(f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"{area} {first} {last}")
        return self.one_of("", "", "1 ", "1-", "00" + self.digits(2) + " ") + number

    def secret(self) -> str:
        alphabet = self.one_of("0123456789abcdef", LETTERS + LETTERS.upper() + "0123456789" * 2)
        return self.chars(LETTERS, 1) + self.digits(1) + self.chars(alphabet, 18, 62)

    def key_name(self) -> str:
        """What stands before a secret."""
        return self.one_of(*KEY_NAMES) + self.one_of(' = "', '="', ": ", "=", " = ", ': "', " is ")

    def harmless(self) -> str:
        """A number, date, version or the like that is no personal data."""
        d, n = self.digits, lambda least, most: f"{self.draw.integers(least, most):02d}"
        date = self.one_of("19", "20") + d(2) + self.one_of("-", "/", ".") + n(1, 13) + self.one_of("-", "/", ".") + n(1, 32)
        clock = f"{n(0, 24)}:{n(0, 60)}"
        return self.one_of(d(1, 4), d(5, 20), d(16), date, f"{date} {clock}", f"{date}T{clock}:{n(0, 60)}", f"{n(1, 32)}.{n(1, 13)}.20{d(2)}", clock,
                           f"{d(1)}.{d(1, 2)}", f"{d(1)}.{d(1, 2)}.{d(1, 2)}", f"${d(1, 3)},{d(3)}.{d(2)}", f"{d(1, 3)},{d(3)},{d(3)}", f"{d(2)}.{d(4)}, {d(2)}.{d(4)}",
                           f"978-{d(1)}-{d(2)}-{d(6)}-{d(1)}", f"19{d(2)}-19{d(2)}", f"{d(1, 3)} %", f"{self.chars(LETTERS, 2, 8)}{d(1, 4)}", f"{d(2)}, {d(2)}, {d(2)} and {d(2)}",
                           f"@{self.chars(LETTERS, 3, 12)}", f"{self.chars(LETTERS.upper(), 2, 3)}-{d(4, 8)}", f"https://{self.chars(LETTERS, 4, 9)}.org/{self.chars(LETTERS, 3, 9)}/{d(2, 9)}")
