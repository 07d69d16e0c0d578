"""Wordings of common licences: their texts' paragraphs, standard file headers and short notices.

Of the long licences the title and opening words stand for the text, as every copy starts with them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A licence's usual wording and the phrases that a copy of it can't lack."""

    label: str
    text: str
    keys: tuple[str, ...]


def _notice(label: str, text: str, *keys: str) -> Notice:
    """A notice in lower-case words, as documents are compared."""
    plain = lambda x: " ".join(re.sub(r"[^0-9a-z]+", " ", x.lower()).split())
    return Notice(label, plain(text), tuple(map(plain, keys)))


_PERMISSIVE = (
    _notice("mit", "released under the MIT license", "MIT license"),
    _notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "permission is hereby granted free of charge"),
    _notice("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
            "of the Software.", "this permission notice shall be included in all copies or substantial portions"),
    _notice("isc", "licensed under the ISC license", "ISC license"),
    _notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.",
            "for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    _notice("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.",
            "for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    _notice("0bsd", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted. THE SOFTWARE IS PROVIDED \"AS IS\"", "with or without fee is hereby granted the software is provided"),
    _notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "redistribution and use in source and binary forms"),
    _notice("bsd", "licensed under the BSD license", "BSD license"),
    _notice("bsd-3-clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
            "promote products derived from this software without specific prior written permission.",
            "may be used to endorse or promote products derived from this software"),
    _notice("unlicense", "This is free and unencumbered software released into the public domain.",
            "free and unencumbered software released into the public domain"),
    _notice("unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
            "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
            "anyone is free to copy modify publish use compile sell or distribute this software"),
    _notice("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
            "liable for any damages arising from the use of this software.", "in no event will the authors be held liable"),
    _notice("bsl-1.0", "Distributed under the Boost Software License, Version 1.0.", "Boost Software License Version 1.0"),
    _notice("bsl-1.0", "Boost Software License - Version 1.0 - August 17th, 2003", "Boost Software License Version 1.0"),
    _notice("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License Version 2.0"),
    _notice("apache-2.0", "licensed under the Apache 2.0 license", "Apache 2.0 license"),
    _notice("apache-2.0", "Apache License Version 2.0, January 2004", "Apache License Version 2.0"),
)

_GNU = [("gpl", "General Public License", ("1", "2", "3")), ("lgpl", "Lesser General Public License", ("2.1", "3")),
        ("lgpl", "Library General Public License", ("2",)), ("agpl", "Affero General Public License", ("3",))]


def _gnu(short: str, name: str, version: str) -> list[Notice]:
    label = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
    return [
        _notice(label, f"licensed under the GNU {name} version {version}", f"GNU {name} version {version}"),
        _notice(label, f"licensed under the GNU {name} v{version}", f"GNU {name} v{version}"),
        _notice(label, f"licensed under the {short}v{version}", f"{short}v{version}"),
        _notice(label, f"under the terms of version {version} of the GNU {name} as published by the Free Software Foundation",
                f"version {version} of the GNU {name}"),
        _notice(label, f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software "
                f"Foundation, either version {version} of the License, or (at your option) any later version.",
                f"GNU {name} as published", f"version {version} of the License"),
        _notice(label, f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software "
                f"Foundation, version {version}.", f"GNU {name} as published", f"Foundation version {version}"),
    ]


_COPYLEFT = (
    _notice("lgpl", "licensed under the GNU Lesser General Public License", "Lesser General Public License"),
    _notice("agpl", "licensed under the GNU Affero General Public License", "Affero General Public License"),
    *(n for short, name, versions in _GNU for version in versions for n in _gnu(short, name, version)),
    _notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Mozilla Public License v 2.0"),
    _notice("mpl-2.0", "licensed under the Mozilla Public License Version 2.0", "Mozilla Public License Version 2.0"),
    _notice("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1",
            "Mozilla Public License Version 1.1"),
    _notice("epl-2.0", "made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License 2.0"),
    _notice("epl-2.0", "Eclipse Public License - v 2.0", "Eclipse Public License v 2.0"),
    _notice("epl-1.0", "made available under the terms of the Eclipse Public License v1.0", "Eclipse Public License v1.0"),
)

_COMMONS = {"by": ["Attribution"], "by-sa": ["Attribution-ShareAlike", "Attribution-Share Alike"],
            "by-nc": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
            "by-nd": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
            "by-nc-sa": ["Attribution-NonCommercial-ShareAlike"],
            "by-nc-nd": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"]}
_PORTS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _commons(kind: str, names: list[str]) -> list[Notice]:
    found = [_notice(f"cc-{kind}", f"available under the Creative Commons {name} License", f"Creative Commons {name} License")
             for name in names]
    for version, port in _PORTS.items():
        label = f"cc-{kind}-{version}"
        found += [_notice(label, f"licensed under a Creative Commons {name} {version} {port} License",
                          f"Creative Commons {name} {version}") for name in names]
        found += [_notice(label, f"licensed under CC {kind} {version}", f"CC {kind} {version}"),
                  _notice(label, f"creativecommons.org/licenses/{kind}/{version}", f"licenses {kind} {version}")]
    return found


_PUBLIC = (
    _notice("cc0-1.0", "dedicated to the public domain under CC0 1.0", "CC0 1.0"),
    _notice("cc0-1.0", "Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"),
    _notice("cc0-1.0", "creativecommons.org/publicdomain/zero/1.0", "publicdomain zero 1.0"),
)

NOTICES = (*_PERMISSIVE, *_COPYLEFT, *(n for kind, names in _COMMONS.items() for n in _commons(kind, names)), *_PUBLIC)
#: Long texts are known by their titles.
NOTICES += tuple(_notice(label, f"GNU {name} Version {version}, {date}", f"{name} Version {version} {date}") for label, name, version, date in (
    ("gpl-2.0", "General Public License", "2", "June 1991"), ("gpl-3.0", "General Public License", "3", "29 June 2007"),
    ("lgpl-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("lgpl-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("agpl-3.0", "Affero General Public License", "3", "19 November 2007")))
