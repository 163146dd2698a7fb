"""A toy ONNX cross-encoder for tests that scores a text pair as the sum of its token IDs."""

from pathlib import Path

from tokenizers import Tokenizer, models, pre_tokenizers

FLOAT, INT64 = 1, 7
INT_ATTRIBUTE, INTS_ATTRIBUTE = 2, 7


def write_summing_model(model_dir: Path, token_ids: dict[str, int]) -> None:
    tokenizer = Tokenizer(
        models.WordLevel({"[UNK]": 0, **token_ids}, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    dtype_attr = _encode_message((1, "to"), (3, FLOAT), (20, INT_ATTRIBUTE))
    cast_node = _encode_message(
        (1, "input_ids"), (2, "ids"), (4, "Cast"), (5, dtype_attr)
    )
    axes_attr = _encode_message((1, "axes"), (8, 1), (20, INTS_ATTRIBUTE))
    sum_node = _encode_message(
        (1, "ids"), (2, "logits"), (4, "ReduceSum"), (5, axes_attr)
    )
    graph = _encode_message(
        (1, cast_node),
        (1, sum_node),
        (11, _encode_tensor_info("input_ids", INT64)),
        (12, _encode_tensor_info("logits", FLOAT)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 7), (7, graph), (8, _encode_message((2, 11))))
    )


def _encode_tensor_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
