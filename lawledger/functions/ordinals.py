"""Arabic ordinals: feminine for articles, masculine for chapters."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, lit, nullif, when

from lawledger.functions.expressions import typed_literal
from lawledger.functions.text import parse_digits

# Ordinals for 1 to 10 in both genders, the tens from 20 to 90, and the hundreds.
FEMININE_ORDINALS = (
    "الأولى",
    "الثانية",
    "الثالثة",
    "الرابعة",
    "الخامسة",
    "السادسة",
    "السابعة",
    "الثامنة",
    "التاسعة",
    "العاشرة",
)
MASCULINE_ORDINALS = (
    "الأول",
    "الثاني",
    "الثالث",
    "الرابع",
    "الخامس",
    "السادس",
    "السابع",
    "الثامن",
    "التاسع",
    "العاشر",
)
TENS = (
    "العشرون",
    "الثلاثون",
    "الأربعون",
    "الخمسون",
    "الستون",
    "السبعون",
    "الثمانون",
    "التسعون",
)
HUNDREDS = (
    "المائة",
    "المائتان",
    "الثلاثمائة",
    "الأربعمائة",
    "الخمسمائة",
    "الستمائة",
    "السبعمائة",
    "الثمانمائة",
    "التسعمائة",
)

MAX_INT32 = 2**31 - 1


@dataclass(frozen=True)
class NumberingScheme:
    """Numbering and title rules for articles or chapters. Headings above `highest_spelled` must use digits."""

    noun: str
    units: tuple[str, ...]
    compound_one: str
    teen: str
    highest: int
    highest_spelled: int = 30

    def spell(self, number: int) -> str:
        """Spell out the ordinal for a number from 1 to `highest`."""
        if not 1 <= number <= self.highest:
            raise ValueError(f"{number} is outside 1 to {self.highest}")
        if number <= 10:
            return self.units[number - 1]
        if number >= 100:
            hundreds_word = HUNDREDS[number // 100 - 1]
            return (
                f"{self.spell(number % 100)} بعد {hundreds_word}"
                if number % 100
                else hundreds_word
            )
        tens, unit = divmod(number, 10)
        if unit == 0:
            return TENS[tens - 2]
        unit_word = self.compound_one if unit == 1 else self.units[unit - 1]
        return (
            f"{unit_word} {self.teen}"
            if tens == 1
            else f"{unit_word} و{TENS[tens - 2]}"
        )

    @cached_property
    def titles(self) -> list[str]:
        """All canonical titles, in numeric order."""
        return [
            f"{self.noun} {self.spell(number)}" for number in range(1, self.highest + 1)
        ]

    @cached_property
    def heading_words(self) -> list[str]:
        """The spelled-out ordinals allowed in a heading, in numeric order."""
        return [self.spell(number) for number in range(1, self.highest_spelled + 1)]

    @cached_property
    def word_pattern(self) -> str:
        """A regex that matches any of `heading_words`, preferring the longest match."""
        below_hundred = (
            f"(?:{'|'.join(sorted(self.heading_words[:99], key=len, reverse=True))})"
        )
        hundreds = "|".join(self.heading_words[99::100])
        return (
            f"(?:{hundreds}|{below_hundred}(?: بعد (?:{hundreds}))?)"
            if hundreds
            else below_hundred
        )

    def title(self, number: Column) -> Column:
        """Return the canonical title for a number, or null if it is outside 1 to `highest`."""
        return get(typed_literal(self.titles, "array<string>"), number - 1)

    def number_of_title(self, title: Column) -> Column:
        """Return the number for a canonical title, or null for any other text."""
        return nullif(
            array_position(typed_literal(self.titles, "array<string>"), title), lit(0)
        ).cast("int")

    def read(self, number_text: Column) -> Column:
        """Parse a heading number written in words or digits, capped at `MAX_INT32`."""
        ordinal_value = array_position(
            typed_literal(self.heading_words, "array<string>"), number_text
        ).cast("int")
        return when(ordinal_value > 0, ordinal_value).otherwise(
            coalesce(parse_digits(number_text), lit(MAX_INT32))
        )


ARTICLE_NUMBERING = NumberingScheme(
    noun="المادة",
    units=FEMININE_ORDINALS,
    compound_one="الحادية",
    teen="عشرة",
    highest=999,
)
CHAPTER_NUMBERING = NumberingScheme(
    noun="الفصل",
    units=MASCULINE_ORDINALS,
    compound_one="الحادي",
    teen="عشر",
    highest=99,
)
