"""Licence wordings as templates, with the markup that ``licenses`` compiles.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose words that may be absent.  ``<<var;words=N>>`` stands
for up to N words of any kind, ``<<var;words=N;match=PATTERN>>`` for up to N words that each match.  Every
other word is mandatory.  Capitals, punctuation and line breaks do not count.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    name: str
    label: str
    text: str


#: Names by which texts mention a licence, wherever their words stand next to each other.
PHRASES = (
    Template("phrase gpl", "gpl", "gnu general public license"),
    Template("phrase apache", "apache", "apache license"),
    Template("phrase cc-by", "cc-by", "cc by"),
    Template("phrase mit", "mit", "mit license"),
)

_VERSION = "<<beginOptional>>version<<endOptional>> <<var;words=2;match=v?[0-9]+>>"
_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY <<var;words=12>> AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL <<var;words=12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
<<var;words=1;match=1|a>> Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
<<var;words=1;match=2|b>> Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

TEMPLATES = (
    Template("gpl notice", "gpl-notice", f"""
        licensed under <<beginOptional>>the terms of<<endOptional>> the GNU <<beginOptional>>Lesser<<endOptional>>
        <<beginOptional>>Affero<<endOptional>> General Public License {_VERSION}"""),
    Template("gpl header", "gpl-notice", """
        This program is free software: you can redistribute it and/or modify it under
        the terms of the GNU General Public License as published by the Free Software Foundation, either version
        <<var;words=2;match=[0-9]+>> of the License, or (at your option) any later version."""),
    Template("apache notice", "apache-notice", f"licensed under the Apache License {_VERSION}"),
    Template("mit notice", "mit-notice", """
        released under the <<beginOptional>>terms of the<<endOptional>> MIT License"""),
    Template("mit notice, licensed", "mit-notice", """
        licensed under the <<beginOptional>>terms of the<<endOptional>> MIT License"""),
    Template("creative commons notice", "cc-notice", """
        licensed under <<beginOptional>>a<<endOptional>> CC BY <<var;words=2;match=nc|nd|sa>>
        <<var;words=2;match=[0-9]+>>"""),
    Template("creative commons notice, long", "cc-notice", """
        licensed under a Creative Commons Attribution <<var;words=3;match=noncommercial|noderivatives|noderivs|sharealike>>
        <<var;words=2;match=[0-9]+>> <<var;words=2>> License"""),
    Template("mit", "mit-text", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice <<beginOptional>>(including the next
        paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        <<var;words=12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    Template("isc", "isc-text", """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var;words=12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""),
    Template("bsd, two clauses", "bsd-2-text", _BSD_CONDITIONS + _WARRANTY),
    Template("bsd, three clauses", "bsd-3-text", f"""{_BSD_CONDITIONS}
        <<var;words=1;match=3|c>> Neither the name of <<var;words=12>> nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.{_WARRANTY}"""),
)
