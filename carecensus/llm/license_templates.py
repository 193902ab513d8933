"""Phrases and notice templates used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice. Notices in a family are nearly identical, so only the best match counts."""

    label: str
    family: str
    text: str


# Phrase-to-label mapping. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Creative Commons abbreviations, mapped to the terms used in the full license name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU = {"gpl": "GNU", "lgpl": "GNU Lesser", "agpl": "GNU Affero"}

# Standard short notices and distinctive sentences from the license texts.
TEMPLATES = (
    Template("mit", "mit", "Released under the MIT License"),
    Template("mit", "mit", "Licensed under the MIT License"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template("apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mpl-2.0",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        Template(label, "gnu", notice.format(f"{name} General Public License"))
        for label, name in _GNU.items()
        for notice in (
            "Licensed under the {}",
            "You can redistribute it and/or modify it under the terms of the {} as published by "
            "the Free Software Foundation",
        )
    ),
    *(
        Template(f"cc-{short_name.lower()}", "creative commons", notice)
        for short_name, terms in _CREATIVE_COMMONS.items()
        for notice in (
            f"Licensed under CC {short_name} 4.0",
            f"Licensed under a Creative Commons {terms} 4.0 International License",
        )
    ),
)
