"""Finds posting sections by position, character by character and without
patterns, as a second opinion on the extractors."""

# Letters that case-insensitive matching takes for another one.
SAME_LETTER = {"ſ": "s", "K": "k", "İ": "i", "ı": "i"}

LABELLED = {
    "req": ("Requirements", ["Benefits", "Selection", "Key Responsibilities"]),
    "benefits": ("Benefits & Perks", ["Selection", "Application"]),
    "duties": ("Key Responsibilities", ["Requirements", "Benefits"]),
    "selection": ("Selection Process", ["Application Location"]),
}
OUTLINE = {
    "req": ("REQUIRED QUALIFICATIONS:", ["PREFERRED", "TECHNICAL"]),
    "benefits": ("BENEFITS:", ["COMPANY"]),
    "duties": ("ESSENTIAL DUTIES AND RESPONSIBILITIES:", ["REQUIRED"]),
    "selection": ("APPLICATION INSTRUCTIONS:", ["CONTACT"]),
}


def folded(text):
    """Lower case, one character for each of the text's."""
    return "".join(SAME_LETTER.get(c) or (c.lower() if len(c.lower()) == 1 else c) for c in text)


def label_end(text, at, label):
    """Where ``label`` ends if it stands at ``at``; white space around its ``&`` is free."""
    for k, part in enumerate(label.split(" & ")):
        if k:
            while text[at:at + 1].isspace():
                at += 1
            if text[at:at + 1] != "&":
                return None
            at += 1
            while text[at:at + 1].isspace():
                at += 1
        if not text.startswith(part, at):
            return None
        at += len(part)
    return at


def between(text, searched, label, stops):
    ends = (label_end(searched, i, label) for i in range(len(text)))
    start = next((end for end in ends if end is not None), None)
    if start is None:
        return None
    found = [i for i in (searched.find(stop, start) for stop in stops) if i >= 0]
    return text[start:min(found, default=len(text))].strip()


def section(text, name):
    """The labelled section in any case, else the outline one as written."""
    if text is None:
        return None
    label, stops = LABELLED[name]
    found = between(text, folded(text), folded(label), [folded(s) for s in stops])
    if found is None:
        found = between(text, text, *OUTLINE[name])
    return found[:500] if found is not None and name == "selection" else found
