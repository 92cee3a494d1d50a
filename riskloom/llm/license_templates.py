"""Templates for detecting common licences: short notices and excerpts from the published licence texts."""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)


class LicenseTemplate(NamedTuple):
    """A licence text to match. Templates in a ``family`` differ by a word or two, so only the best match counts."""

    license: str
    family: str
    category: str
    text: str


def _build_gnu_templates(
    license: str, title: str, version: str
) -> list[LicenseTemplate]:
    grant = "you can redistribute it and/or modify it under the terms of"
    notices = (
        f"licensed under the {title}, version {version}",
        f"{grant} the {title} as published by the Free Software Foundation, either version {version} of the License",
    )
    return [LicenseTemplate(license, "GNU", "copyleft", text) for text in notices]


def _build_creative_commons_templates(
    code: str, title: str, category: str
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(f"CC-{code}-{version}", "CC", category, text)
        for version in ("3.0", "4.0")
        for text in (f"CC {code} {version}", f"Creative Commons {title} {version}")
    ]


_NOTICES = (
    LicenseTemplate(
        "All-Rights-Reserved", "reserved", "proprietary", "All rights reserved."
    ),
    LicenseTemplate("MIT", "MIT", "permissive", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "Apache-2.0", "Apache", "permissive", "under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "Apache-2.0",
        "Apache",
        "permissive",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
        "irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "BSD-2",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "BSD-3",
        "permissive",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    LicenseTemplate(
        "ISC",
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "MPL",
        "copyleft",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC0", "public_domain", "CC0 1.0 Universal"),
    *_build_gnu_templates("GPL-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("GPL-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL-3.0", "GNU Affero General Public License", "3"),
    *_build_creative_commons_templates("BY", "Attribution", "permissive"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "no_derivatives"
    ),
    *_build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "noncommercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "noncommercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "noncommercial"
    ),
)

_SPDX_TAGS = {
    notice._replace(text=f"SPDX-License-Identifier: {notice.license}")
    for notice in _NOTICES
    if notice.category != "proprietary"
}

TEMPLATES = (*_NOTICES, *sorted(_SPDX_TAGS))
