"""Notice templates for detecting common licences."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence notice template: its standard `text` and the `key_phrases` from it that a match must contain.

    Without key phrases, the full text must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


def _build_gnu_notices(label: str, name: str, version: str) -> list[Notice]:
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by"
        f" the Free Software Foundation, either version {version} of the License"
    )
    return [
        Notice(label, header, (name, f"version {version}")),
        Notice(label, f"under the {name}, version {version}"),
        Notice(label, f"SPDX-License-Identifier: {label}"),
    ]


def _build_creative_commons_notices(label: str, terms: str) -> list[Notice]:
    name = f"Creative Commons {terms} 4.0"
    return [
        Notice(label, f"licensed under a {name} International License", (name,)),
        Notice(label, f"{label} 4.0"),
    ]


# The officially published grant clause or standard header of each licence, plus its short forms.
COMMON_NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License",
        ("Apache License", "2.0"),
    ),
    Notice("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice("bsd", "SPDX-License-Identifier: BSD"),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    *_build_gnu_notices("gpl-2", "GNU General Public License", "2"),
    *_build_gnu_notices("gpl-3", "GNU General Public License", "3"),
    *_build_gnu_notices("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_notices("lgpl-3", "GNU Lesser General Public License", "3"),
    *_build_gnu_notices("agpl-3", "GNU Affero General Public License", "3"),
    *_build_creative_commons_notices("cc-by", "Attribution"),
    *_build_creative_commons_notices("cc-by-sa", "Attribution-ShareAlike"),
    *_build_creative_commons_notices("cc-by-nd", "Attribution-NoDerivatives"),
    *_build_creative_commons_notices("cc-by-nc", "Attribution-NonCommercial"),
    *_build_creative_commons_notices(
        "cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_notices(
        "cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    Notice("cc0", "CC0 1.0"),
    Notice("all-rights-reserved", "All rights reserved"),
)
