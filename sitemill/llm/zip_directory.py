"""List the members of a ZIP file by reading only its directory records and headers (PKWARE APPNOTE, section 4.3)."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format of each record type. Unused fields are skipped as padding.
_EOCD_RECORD = b"PK\x05\x06", "<4x6xHLLH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4x4xQ4x"
_ZIP64_EOCD_RECORD = b"PK\x06\x06", "<4x28xQQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<4x4xHH8xLLHHH8xL"
_LOCAL_HEADER = b"PK\x03\x04", "<4x22xHH"
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


@dataclass(frozen=True)
class ZipMember:
    """A ZIP entry whose data, compressed with `method`, occupies `size` bytes starting at `offset`."""

    name: str
    method: int
    offset: int
    size: int


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members in the central directory. Raise `ValueError` if the file is truncated or corrupt."""
    count, offset = _locate_central_directory(file)
    for _ in range(count):
        fields, offset = _read(file, offset, _CENTRAL_HEADER)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        name_and_extra = file.read_at(name_size + extra_size, offset)
        offset += name_size + extra_size + comment_size
        name = name_and_extra[:name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset], name_and_extra[name_size:]
        )
        local_sizes, header_end = _read(file, header_offset, _LOCAL_HEADER)
        yield ZipMember(name, method, header_end + sum(local_sizes), size)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the member count and the offset of the central directory."""
    signature, fmt = _EOCD_RECORD
    tail_start = max(file.size() - struct.calcsize(fmt) - _MAX_COMMENT_BYTES, 0)
    tail = file.read_at(file.size() - tail_start, tail_start)
    # The archive comment may also contain the signature. The real EOCD record's comment ends at EOF.
    match_index = max(len(tail) - struct.calcsize(fmt) + 1, 0)
    while (
        match_index := tail.rfind(signature, 0, match_index + len(signature) - 1)
    ) >= 0:
        (count, _, offset, comment_size), end = _read(
            file, tail_start + match_index, _EOCD_RECORD
        )
        if end + comment_size == file.size():
            break
    else:
        raise ValueError("the ZIP directory is missing")
    locator_offset = tail_start + match_index - struct.calcsize(_ZIP64_LOCATOR[1])
    if locator_offset >= 0 and file.read_at(4, locator_offset) == _ZIP64_LOCATOR[0]:
        (zip64_eocd_offset,), _ = _read(file, locator_offset, _ZIP64_LOCATOR)
        (count, _, offset), _ = _read(file, zip64_eocd_offset, _ZIP64_EOCD_RECORD)
    return count, offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_IN_ZIP64_EXTRA)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values


def _read(
    file: pa.NativeFile, offset: int, record_type: tuple[bytes, str]
) -> tuple[tuple[int, ...], int]:
    """Read the record at `offset` and return its fields and end offset."""
    signature, fmt = record_type
    end = offset + struct.calcsize(fmt)
    if end > file.size() or not (data := file.read_at(end - offset, offset)).startswith(
        signature
    ):
        raise ValueError(f"the ZIP record at byte {offset} is damaged")
    return struct.unpack(fmt, data), end
