"""Default licence templates: labels and key phrases from standard licence notices and texts."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text matches `label` if it contains every `mandatory` phrase. `supporting` phrases only raise the score."""

    label: str
    mandatory: tuple[str, ...]
    supporting: tuple[str, ...] = ()


_GNU_NOTICE = ("free software foundation", "without any warranty")
_MIT_GRANT = (
    "permission is hereby granted, free of charge",
    "the above copyright notice and this permission notice",
)
_BSD_GRANT = (
    "redistribution and use in source and binary forms",
    "must retain the above copyright notice",
)
_BSD_DISCLAIMER = ("provided by the copyright holders and contributors",)
_CREATIVE_COMMONS = ("creative commons",)

TEMPLATES = (
    LicenseTemplate("agpl", ("gnu affero general public license",), _GNU_NOTICE),
    LicenseTemplate(
        "apache",
        ("apache license",),
        ("licensed under the apache license", "without warranties or conditions"),
    ),
    LicenseTemplate(
        "apache-2.0", ("apache license, version 2.0",), ("www.apache.org/licenses",)
    ),
    LicenseTemplate("apache-2.0", ("spdx-license-identifier: apache-2.0",)),
    LicenseTemplate(
        "boost",
        ("boost software license",),
        ("distributed under the boost software license",),
    ),
    LicenseTemplate("bsd", _BSD_GRANT, _BSD_DISCLAIMER),
    LicenseTemplate("bsd", ("spdx-license-identifier: bsd",)),
    LicenseTemplate(
        "bsd-3-clause", (*_BSD_GRANT, "endorse or promote products"), _BSD_DISCLAIMER
    ),
    LicenseTemplate("cc-by", ("cc by",), ("licensed under cc by", *_CREATIVE_COMMONS)),
    LicenseTemplate(
        "cc-by", ("creative commons attribution",), ("creativecommons.org/licenses/by",)
    ),
    LicenseTemplate("cc-by-nc", ("cc by-nc",), _CREATIVE_COMMONS),
    LicenseTemplate("cc-by-nc", ("creative commons", "attribution-noncommercial")),
    LicenseTemplate("cc-by-nc-nd", ("cc by-nc-nd",), _CREATIVE_COMMONS),
    LicenseTemplate("cc-by-nc-sa", ("cc by-nc-sa",), _CREATIVE_COMMONS),
    LicenseTemplate("cc-by-nd", ("cc by-nd",), _CREATIVE_COMMONS),
    LicenseTemplate("cc-by-sa", ("cc by-sa",), _CREATIVE_COMMONS),
    LicenseTemplate("cc-by-sa", ("creative commons", "attribution-sharealike")),
    LicenseTemplate("cc0", ("cc0 1.0",), ("public domain dedication",)),
    LicenseTemplate(
        "epl",
        ("eclipse public license",),
        ("this program and the accompanying materials",),
    ),
    LicenseTemplate(
        "gpl",
        ("gnu general public license",),
        ("under the gnu general public license", *_GNU_NOTICE),
    ),
    LicenseTemplate("gpl", ("spdx-license-identifier: gpl",)),
    LicenseTemplate("gpl-2.0", ("gnu general public license, version 2",), _GNU_NOTICE),
    LicenseTemplate(
        "gpl-2.0",
        ("gnu general public license", "version 2 of the license"),
        _GNU_NOTICE,
    ),
    LicenseTemplate("gpl-3.0", ("gnu general public license, version 3",), _GNU_NOTICE),
    LicenseTemplate(
        "gpl-3.0",
        ("gnu general public license", "version 3 of the license"),
        _GNU_NOTICE,
    ),
    LicenseTemplate(
        "isc",
        (
            "permission to use, copy, modify",
            "for any purpose with or without fee is hereby granted",
        ),
    ),
    LicenseTemplate("lgpl", ("gnu lesser general public license",), _GNU_NOTICE),
    LicenseTemplate("mit", ("mit license",), ("under the mit license", *_MIT_GRANT)),
    LicenseTemplate("mit", _MIT_GRANT, ('the software is provided "as is"',)),
    LicenseTemplate("mit", ("spdx-license-identifier: mit",)),
    LicenseTemplate(
        "mpl",
        ("mozilla public license",),
        ("this source code form is subject to the terms",),
    ),
    LicenseTemplate(
        "rights-reserved", ("all rights reserved",), ("proprietary and confidential",)
    ),
    LicenseTemplate(
        "unlicense",
        ("free and unencumbered software released into the public domain",),
        ("unlicense.org",),
    ),
)
