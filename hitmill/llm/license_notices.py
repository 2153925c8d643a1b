"""Common notice templates and phrases used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class NoticeTemplate(NamedTuple):
    """A license notice template. Templates in a ``family`` are nearly identical, so only the best match is kept."""

    label: str
    family: str
    text: str


# Maps phrases that explicitly name a license to its label.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# The opening sentences of standard license notices, and their common one-line forms.
STANDARD_NOTICES = (
    *(
        NoticeTemplate(label, "gnu", text.format(f"GNU {name} Public License"))
        for label, name in _GNU.items()
        for text in (
            "This program is free software: you can redistribute it and/or modify it under the terms of the {} "
            "as published by the Free Software Foundation",
            "is licensed under the {}",
        )
    ),
    *(
        NoticeTemplate(f"cc-{code}", "creative-commons", text)
        for code, name in _CREATIVE_COMMONS.items()
        for text in (
            f"This work is licensed under a Creative Commons {name} 4.0 International License",
            f"licensed under CC {code} 4.0",
        )
    ),
    NoticeTemplate(
        "cc0",
        "cc0",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    NoticeTemplate(
        "apache", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    NoticeTemplate(
        "apache",
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    NoticeTemplate("mit", "mit", "released under the MIT License"),
    NoticeTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    NoticeTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    NoticeTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    NoticeTemplate(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    NoticeTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    NoticeTemplate("all-rights-reserved", "reserved", "All rights reserved"),
)
