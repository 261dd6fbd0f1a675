"""Reference implementation that parses and applies amendment notes sequentially, using Python regexes."""

import re
from collections import Counter

import regex

from tests.plain.page import Page, bare
from tests.support import read_rows

PHRASE_PATTERN = r'(?:عبارة|كلمة)\s*(?:"[^"]+"|\([^()]+\))'
L = r"\(\s*(?:\d+|[أ-ي]ـ?)\s*\)"
PARAGRAPH_REF_PATTERN = rf"الفقر(?:ة|تين|ات)\s*{L}(?:\s*و\s*{L})*"
T = rf'(?:(?!إحلال|حذف|إضافة|تعديل\s|{PARAGRAPH_REF_PATTERN})[^"])*?بالنص\s+(?:الآتي|التالي)\s*:\s*"[^"]+"'
EDIT_PATTERN = re.compile(
    f"(?P<substitute>إحلال {PHRASE_PATTERN} محل {PHRASE_PATTERN})|(?P<insert>إضافة {PHRASE_PATTERN} بعد {PHRASE_PATTERN})|(?P<remove>حذف {PHRASE_PATTERN})"
    f"|(?P<append>إضافة عبارة إلى نهاية المادة{T})|(?P<delete>حُ?ذفت? {PARAGRAPH_REF_PATTERN})|(?P<rewrite>(?:عُ?دلت|تعديل) الفقرة {L}{T})"
    f"|(?P<add>إضافة فقرة تحمل الرقم {L}{T})|(?P<replace>(?:عُ?دلت|تعديل) هذه المادة{T})".replace(
        " ", r"\s+"
    )
)
REPLACEMENT_MARKER_PATTERN = r"(?s)(?:وبهذا\s*يصبح|ويكون)\s*نص\s*المادة.*?(?:كما\s*يل[ىي]|كالتال[ىي])|لتكون\s*بالنص\s*التالي"
CITATION_PATTERN = r"بموجب\s+(ال)?(قرار|مرسوم|أمر)(\s+\S+){0,3}?\s+رقم\s*\([^()]+\)(\s*[وب]تاريخ[\s\d/]+هـ?)?"
FILLER_WORDS = "و ب وذلك من في إلى هذه هذا المادة البند الواردة أينما وردت عدل عدلت عجز تم تعديل لتكون لتصبح".split()
ABJAD_LETTERS = "".join("أبجد هوز حطي كلمن سعفص قرشت ثخذ ضظغ".split())


def label_of(written: str) -> str:
    label = written.strip("()").strip()
    return str(int(label)) if label.isdecimal() else label[0]


def read_latest_pages(path: str, calendar) -> list[Page]:
    objects = read_rows(path, "bronze_objects") + sorted(
        read_rows(path, "amended_objects"), key=lambda r: r.object_id
    )
    text_by_key = {row.raw_object_key: row.raw_text for row in objects}
    return [
        Page(key, text, calendar)
        for key, text in text_by_key.items()
        if key.endswith("/raw.txt")
    ]


def get_text_before_metadata(text: str) -> str:
    lines = text.split("\n")
    return "\n".join(
        lines[
            : next(
                (
                    i
                    for i, line in enumerate(lines)
                    if line.strip() in ("الإسم", "الاسم")
                ),
                None,
            )
        ]
    )


def read_notes(path: str, calendar) -> list[tuple]:
    notes, note_counts = [], Counter()
    for page in read_latest_pages(path, calendar):
        for heading in page.headings:
            block = (
                heading.section
                if heading.is_repeat
                else heading.section.partition("تعديلات المادة")[2]
            )
            for note in filter(
                None,
                map(str.strip, f"\n{get_text_before_metadata(block)}".split("\n-")),
            ):
                note_counts[page.key, heading.number] += 1
                notes.append(
                    (
                        page.key,
                        heading.number,
                        note_counts[page.key, heading.number],
                        note,
                    )
                )
    return notes


def extract_replacement_text(note: str) -> str:
    """Return the note's replacement text for the whole article, or an empty string if there is none."""
    marker_end = max(
        (match.end() for match in re.finditer(REPLACEMENT_MARKER_PATTERN, note)),
        default=len(note),
    )
    is_partial = re.search(
        r"إحلال|حذف|إضافة|الفقر(ة|تين|ات)\s|(عجز|صدر)\s+(هذه|المادة)", note[:marker_end]
    )
    return "" if is_partial else re.sub(r"\A[\s:;,،.-]+", "", note[marker_end:])


def parse_edits(note: str) -> list[tuple]:
    if replacement := extract_replacement_text(note):
        return [
            (
                "replace",
                (),
                None,
                re.sub(r"(?s)\A\((.*?)(\)\.?)?\Z", r"\1", replacement).strip(),
            )
        ]
    remainder, edits = EDIT_PATTERN.sub("#", note), []
    for match in EDIT_PATTERN.finditer(note):
        action = match.lastgroup
        labels = re.findall(L, match[0])
        if action in ("substitute", "insert", "remove"):
            *new, old = (
                re.search(r'(?s)["(](.*).', phrase)[1]
                for phrase in re.findall(PHRASE_PATTERN, match[0])
            )
            labels = re.findall(
                L, "".join(re.findall(PARAGRAPH_REF_PATTERN, remainder)[:1])
            )
            new = next(iter(new), None)
        elif action == "delete":
            old = new = None
        else:
            labels = labels[: action in ("rewrite", "add")]
            old = None
            new = match[0].split('"')[1]
        edits.append((action, tuple(map(label_of, labels)), old, new))
    return (
        edits
        if edits and not re.search("إحلال|حذف|إضافة|الفرعية|بالنص", remainder)
        else [("unknown", (), None, None)]
    )


def get_unparsed_reason(note: str, previous_notes: list[str]) -> str | None:
    def mask_edit(match: re.Match) -> str:
        qualifier = re.match(r"(?s).*?(?:المادة|\))(.*)بالنص", match[0].split('"')[0])
        return (
            f" {qualifier[1]} "
            if match.lastgroup in ("append", "rewrite", "add", "replace")
            else " "
        )

    edits = parse_edits(note)
    remainder = EDIT_PATTERN.sub(mask_edit, note)
    n_scopes = len(re.findall(PARAGRAPH_REF_PATTERN, remainder))
    n_phrases = sum(old is not None for _, _, old, _ in edits)
    unparsed_text = bare(
        re.sub(
            rf"{PARAGRAPH_REF_PATTERN}|\n(الفصل|الباب)\s[^\n]*|{CITATION_PATTERN}",
            " ",
            remainder,
        )
    )
    is_renumbered = any(
        re.search(r"إعادة\s+(ترتيب|ترقيم)", previous_note)
        for previous_note in previous_notes
    )
    reasons = {
        None: extract_replacement_text(note),
        "unknown_edit": edits[0][0] == "unknown",
        "unclear_scope": n_scopes > (n_phrases == 1),
        "unread_words": set(re.sub("[.,،]", " ", unparsed_text).split())
        - set(FILLER_WORDS),
        "stale_labels": is_renumbered and any(labels for _, labels, _, _ in edits),
    }
    return next((reason for reason, applies in reasons.items() if applies), None)


def apply_edit(text: str, edit: tuple, require_unique_match: bool) -> str | None:
    """Apply an edit line by line and return the updated text, or None if the edit cannot be applied."""
    action, target_labels, old, new = edit
    if action in ("replace", "append"):
        return new if action == "replace" else f"{text} {new}"
    # Each paragraph is [label, prefix, body lines]. The first entry holds any text before the first label.
    paragraphs = [[None, "", []]]
    for line in text.split("\n"):
        match = target_labels and re.match(
            r"[ \t]*\(?[ \t]*(\d+|[أ-ي]ـ?)[ \t]*[-–)]", line
        )
        if match and (
            len(paragraphs) == 1 or paragraphs[1][0].isdecimal() == match[1].isdecimal()
        ):
            paragraphs.append([label_of(match[1]), match[0], [line[match.end() :]]])
        else:
            paragraphs[-1][2].append(line)
    labels = [label for label, *_ in paragraphs[1:]]
    target_paragraphs = [
        paragraph
        for paragraph in paragraphs
        if not target_labels or paragraph[0] in target_labels
    ]

    if action == "add":
        (label,), rank = target_labels, (
            int if target_labels[0].isdecimal() else ABJAD_LETTERS.find
        )
        if label in labels or any(
            other.isdecimal() != label.isdecimal() for other in labels
        ):
            return None
        insert_index = next(
            (i for i, other in enumerate(labels) if rank(other) > rank(label)),
            len(labels),
        )
        paragraphs.insert(insert_index + 1, [label, f"{label}-", [f" {new}"]])
    elif any(labels.count(label) != 1 for label in target_labels):
        return None
    elif old is None:
        for paragraph in target_paragraphs:
            paragraph[2] = [f" {new}"] if action == "rewrite" else []
    else:
        whole_word_pattern = regex.compile(
            rf"(?<![\p{{L}}\p{{M}}\d]){regex.escape(old)}(?![\p{{L}}\p{{M}}\d])"
        )
        n_matches = 0
        for paragraph in target_paragraphs:
            body = "\n".join(paragraph[2])
            for match in reversed(
                list(
                    whole_word_pattern.finditer(
                        body, len(body) - len(body.lstrip()), len(body.rstrip())
                    )
                )
            ):
                before = body[: match.start()]
                after = body[match.end() :]
                n_matches = n_matches + 1
                edited_by_action = {
                    "substitute": f"{before}{new}",
                    "insert": f"{before}{old} {new}",
                }
                body = edited_by_action.get(action, before.removesuffix(" ")) + after
            paragraph[2] = [body]
        if not n_matches or (require_unique_match and n_matches > 1):
            return None
    return "\n".join(
        prefix + "\n".join(lines) for _, prefix, lines in paragraphs if lines
    )


def replay_notes(text: str, notes: list[str]) -> tuple[str, int, tuple[int, ...]]:
    """Apply notes in order and return the final text, the applied count and the 1-based positions of skipped notes."""
    unapplied = []
    for index, note in enumerate(notes):
        draft = None if get_unparsed_reason(note, notes[:index]) else text
        for edit in parse_edits(note):
            draft = (
                None
                if draft is None
                else apply_edit(draft.strip(), edit, "عجز" in note)
            )
        if draft is None:
            unapplied.append(index + 1)
        else:
            text = draft.strip()
    return text, len(notes) - len(unapplied), tuple(unapplied)
