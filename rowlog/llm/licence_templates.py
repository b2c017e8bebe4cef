"""Text templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text pattern and the ``label`` assigned to its matches.

    A match must cover at least ``min_coverage`` of the text's IDF weight, counting words within
    ``slack`` of their expected position, and contain all ``key_phrases`` word for word. Its score
    is its coverage multiplied by ``confidence``.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    min_coverage: float = 0.75
    slack: int = 3
    confidence: float = 1.0


def make_mention_template(label: str, phrase: str) -> Template:
    """Create a licence name template with half confidence, since a mention may not be a grant."""
    return Template(label, phrase, (phrase,), min_coverage=1, slack=0, confidence=0.5)


MENTION_TEMPLATES = (
    make_mention_template("mit", "mit license"),
    make_mention_template("apache", "apache license"),
    make_mention_template("gpl", "general public license"),
)

_GNU_LICENCES = {
    "gpl-2.0": ("GNU General Public License", "version 2"),
    "gpl-3.0": ("GNU General Public License", "version 3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "version 3"),
    "agpl-3.0": ("GNU Affero General Public License", "version 3"),
}
_GNU_NOTICES = (
    "licensed under the {name}, {version}",
    "you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either {version} of the License",
)
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Grant clauses and standard notices of common licences.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        "released under the MIT License",
        ("under the MIT License",),
        min_coverage=0.6,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
        min_coverage=0.6,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",), min_coverage=0.5),
    Template(
        "all-rights-reserved",
        "All rights reserved",
        ("All rights reserved",),
        confidence=0.8,
    ),
    *(
        Template(label, notice.format(name=name, version=version), (name, version))
        for label, (name, version) in _GNU_LICENCES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        Template(
            f"cc-{code}-4.0",
            f"licensed under {name} 4.0",
            (f"{name} 4.0",),
            min_coverage=0.5,
        )
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC {code}", f"Creative Commons {terms}")
    ),
)
