"""Build a minimal ONNX model directly in the protobuf wire format."""

import numpy as np


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_field(field_number, *values):
    def encode_value(value):
        if isinstance(value, int):
            return _encode_varint(8 * field_number) + _encode_varint(value)
        return _encode_varint(8 * field_number + 2) + _encode_varint(len(value)) + value

    return b"".join(map(encode_value, values))


def make_stub_network(candidates, input_size, class_names):
    """Build a stub detector that takes square input and returns fixed rows of boxes and class scores."""
    output = np.array([candidates], "<f4").transpose(0, 2, 1)

    def encode_value_info(name, shape):
        dims = _encode_field(1, *(_encode_field(1, dim) for dim in shape))
        return _encode_field(1, name) + _encode_field(
            2, _encode_field(1, _encode_field(1, 1) + _encode_field(2, dims))
        )

    tensor = (
        _encode_field(1, *output.shape)
        + _encode_field(2, 1)
        + _encode_field(8, b"w")
        + _encode_field(9, output.tobytes())
    )
    graph = _encode_field(
        1,
        _encode_field(1, b"w")
        + _encode_field(2, b"out")
        + _encode_field(4, b"Identity"),
    ) + _encode_field(5, tensor)
    graph += _encode_field(
        11, encode_value_info(b"in", (1, 3, input_size, input_size))
    ) + _encode_field(12, encode_value_info(b"out", output.shape))
    metadata = _encode_field(1, b"names") + _encode_field(2, repr(class_names).encode())
    return (
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 13))
        + _encode_field(14, metadata)
    )
