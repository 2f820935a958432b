"""Templates for common licence names, notices and grants."""

from dataclasses import dataclass

# A name alone scores lower: it may be just a mention, while a notice says the licence applies.
NAME_RELEVANCE = 0.6


@dataclass(frozen=True)
class Template:
    """A licence text pattern and its label. Phrases in {braces} must match word for word."""

    name: str
    label: str
    text: str
    relevance: float = 1.0


def _build_name_templates(labels_by_name: dict[str, str]) -> tuple[Template, ...]:
    return tuple(
        Template(name, label, f"{{{name}}}", NAME_RELEVANCE)
        for name, label in labels_by_name.items()
    )


# Names of the four major licence families.
FAMILY_NAMES = _build_name_templates(
    {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
)

# Names of other licences and of variants of the major families.
OTHER_NAMES = _build_name_templates(
    {
        "gnu lesser general public license": "lgpl",
        "gnu affero general public license": "agpl",
        "gnu free documentation license": "gfdl",
        "mozilla public license": "mpl",
        "eclipse public license": "epl",
        "bsd license": "bsd",
        "isc license": "isc",
        "creative commons attribution": "cc-by",
        "cc by sa": "cc-by-sa",
        "cc by nd": "cc-by-nd",
        "cc by nc": "cc-by-nc",
        "cc by nc sa": "cc-by-nc-sa",
        "cc by nc nd": "cc-by-nc-nd",
        "cc0 1.0": "cc0",
        "all rights reserved": "all-rights-reserved",
    }
)

# Short notices, SPDX tags, and the opening sentences of the public licence texts and headers.
NOTICES = (
    Template(
        "gpl-2.0 notice",
        "gpl-2.0",
        "under the {GNU General Public License}, {version 2}",
    ),
    Template(
        "gpl-3.0 notice",
        "gpl-3.0",
        "under the {GNU General Public License}, {version 3}",
    ),
    Template(
        "apache-2.0 notice", "apache-2.0", "under the {Apache License}, {Version 2.0}"
    ),
    Template("mit release", "mit", "Released under the {MIT License}"),
    Template("mit notice", "mit", "Licensed under the {MIT License}"),
    Template("cc-by-4.0 notice", "cc-by-4.0", "Licensed under {CC BY 4.0}"),
    Template("cc-by-sa-4.0 notice", "cc-by-sa-4.0", "Licensed under {CC BY-SA 4.0}"),
    Template("cc-by-nc-4.0 notice", "cc-by-nc-4.0", "Licensed under {CC BY-NC 4.0}"),
    Template("gpl-2.0 tag", "gpl-2.0", "{SPDX-License-Identifier: GPL-2.0}"),
    Template("gpl-3.0 tag", "gpl-3.0", "{SPDX-License-Identifier: GPL-3.0}"),
    Template("apache-2.0 tag", "apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    Template("mit tag", "mit", "{SPDX-License-Identifier: MIT}"),
    Template("bsd tag", "bsd", "{SPDX-License-Identifier: BSD}"),
    *(
        Template(
            f"gpl-{version}.0 header",
            f"gpl-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the {GNU General Public License} as published by the Free Software "
            f"Foundation, either {{version {version}}} of the License, or (at your option) any "
            "later version.",
        )
        for version in (2, 3)
    ),
    Template(
        "mpl-2.0 header",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    ),
    Template(
        "mit grant",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    Template(
        "bsd grant",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "isc grant",
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose with "
        "or without fee {is hereby granted}",
    ),
    Template(
        "unlicense grant",
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}.",
    ),
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + NOTICES
