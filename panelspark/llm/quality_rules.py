"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelspark.functions.expressions import any_of, let, literal, is_in
from panelspark.llm.corpus import WORD_PATTERN, with_struct_fields, split_words

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be but by for from had has have he i in is it not of on or she that the they
    this to was we were which with you
    als auch auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu
    au avec ce dans de du en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
""".split()


@dataclass(frozen=True)
class QualityRule:
    """Limits, themselves allowed, on a count or on its ratio to the count ``per``."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self, counts: str) -> str:
        """SQL that tests a struct of counts. Limits are decimals, so a tie is exactly a tie."""
        whole = f"{counts}.{self.per}" if self.per else "1"
        limits = (("<", self.at_least), (">", self.at_most))
        return any_of(
            f"{counts}.{self.count} {beyond} {limit}BD * {whole}"
            for beyond, limit in limits
            if limit is not None
        )


QUALITY_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", at_most=0.4),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("short_lines", "n_words", "n_lines", at_least=3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.5),
)

# Where the three-word windows start that share their hash with another. Hash and start are packed
# into one number, because numbers sort many times faster than the windows themselves.
_REPEAT_CANDIDATE_STARTS = let(
    f"transform(suspects, key -> int(key & {2**31 - 1}))",
    keys="""sort_array(transform(slice(words, 3, size(words)), (third, i) ->
        shiftleft(xxhash64(words[i], words[i + 1], third), 31) | i))""",
    suspects="""filter(keys, (key, i) -> shiftright(key ^ get(keys, i - 1), 31) = 0
        OR shiftright(key ^ get(keys, i + 1), 31) = 0)""",
)
# The suspects are then sorted and compared by their words, so a shared hash alone never counts.
_WORDS_IN_REPEATED_WINDOWS = let(
    "size(array_distinct(flatten(transform(repeated, w -> array(w.at, w.at + 1, w.at + 2)))))",
    windows=f"""sort_array(transform({_REPEAT_CANDIDATE_STARTS}, i ->
        named_struct('gram', concat_ws(' ', words[i], words[i + 1], words[i + 2]), 'at', i)))""",
    repeated="""filter(windows, (w, i) ->
        w.gram = get(windows, i - 1).gram OR w.gram = get(windows, i + 1).gram)""",
)


def _named_struct(fields: dict[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def _build_assessment_expr(
    rules: Sequence[QualityRule], stop_words: Iterable[str]
) -> str:
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(content, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(content, r'\p{Lu}')",
        "n_stop_words": f"size(filter(words, word -> {is_in('lower(word)', stop_words)}))",
        "n_repeat_words": _WORDS_IN_REPEATED_WINDOWS,
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": r"size(filter(lines, line -> line RLIKE r'^\s*[-*•‣◦]\s'))",
        "n_ellipsis_lines": "size(filter(lines, line -> rtrim(line) LIKE ANY ('%...', '%…')))",
    }
    broken = (
        f"IF({rule.broken('counts')}, {literal(rule.name)}, NULL)" for rule in rules
    )
    verdict = {"broken_rules": "broken", "kept": "size(broken) = 0"}
    return let(
        _named_struct({name: f"counts.{name}" for name in counts} | verdict),
        content="coalesce(text, '')",
        words=split_words("content"),
        lines=rf"filter(split(content, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
        counts=_named_struct({name: f"bigint({sql})" for name, sql in counts.items()}),
        broken=f"filter(array({', '.join(['string(NULL)', *broken])}), name -> name IS NOT NULL)",
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts of every whole ``text``, the names of its ``broken_rules``, and ``kept``.

    Lines count only if they hold a word. ``n_dup_lines`` counts those equal to an earlier one, and
    ``n_repeat_words`` the words in any three-word window that the text has more than once. Pass
    ``stop_words`` in lower case for other languages than the four of the default.

    Nothing is shuffled: each row is judged alone, repeated or not, and no rows give no rows. Null
    and empty texts count 0 throughout, which breaks no ratio but is too short; no text is too long.
    Other columns pass through, nulls included, unless a result has their name and replaces them.
    """
    return with_struct_fields(docs, _build_assessment_expr(rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, unchanged."""
    return docs.filter(f"{_build_assessment_expr(rules, stop_words)}.kept")
