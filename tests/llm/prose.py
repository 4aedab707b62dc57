"""Synthetic text generation for tests."""

import random
import re
import string

SYLLABLES = "ba do ki lu me no pa ri su te vo zé".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator(random.Random):
    def word(self) -> str:
        return "".join(self.choices(SYLLABLES, k=self.randint(1, 3)))

    def text(self, num_words: int) -> str:
        return " ".join(self.word() for _ in range(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.word() + "x"
        return " ".join(words)

    def around(self, passage: str, num_words: int = 60) -> str:
        prefix_length = self.randint(0, num_words)
        return " ".join(
            [self.text(prefix_length), passage, self.text(num_words - prefix_length)]
        )


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
