"""CSV options shared by all text files: RFC 4180 quoting, with whitespace preserved."""

_QUOTE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LINE_SEP_OPTIONS = {"lineSep": "\n"}

WRITE_OPTIONS = _QUOTE_OPTIONS | _LINE_SEP_OPTIONS

# Spark reads a quoted "" as null unless nullValue is set to something else. Use a Unicode
# noncharacter, which never occurs in real data. An unquoted empty field is null either way.
_BASE_READ_OPTIONS = _QUOTE_OPTIONS | {"nullValue": chr(0xFFFF)}

# For fields that may contain line breaks. Such files are not splittable: one task reads each.
READ_OPTIONS = _BASE_READ_OPTIONS | _LINE_SEP_OPTIONS | {"multiLine": "true"}
# For extracts of any size with one record per line. The header is validated against the schema.
EXTRACT_OPTIONS = _BASE_READ_OPTIONS | {"header": "true", "enforceSchema": "false"}
# Fail on corrupt or missing input files, regardless of the session config.
STRICT_FILE_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
# For the text source. These files are edited by hand, so skip verification against the checksum
# files that Spark writes alongside local files.
EDITED_FILE_OPTIONS = STRICT_FILE_OPTIONS | {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
