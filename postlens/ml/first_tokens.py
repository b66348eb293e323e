"""Prune an ONNX graph to output only the first tokens' hidden states, as the rest are never read.

After the last attention layer, token states no longer affect each other, so computing them for
the remaining tokens is unnecessary. Requires ``protobuf``, which comes with ``onnxruntime``.
"""

import sys
from functools import cache

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIDDEN_STATE_OUTPUT = "last_hidden_state"

# ONNX Runtime uses a separate kernel for single-row multiplication, which rounds differently.
_KEPT_TOKENS = 2
_ELEMENTWISE_OPS = {
    "Add",
    "Sub",
    "Mul",
    "Div",
    "Tanh",
    "Relu",
    "Gelu",
    "Erf",
    "Identity",
}
_AXIS_OPS = {"LayerNormalization", "Softmax"}
_INT64 = 7

# The ONNX schema fields used here, with their field numbers. Other fields are preserved unparsed.
_FIELDS = {
    "Tensor": {
        "dims": (1, int),
        "data_type": (2, int),
        "name": (8, str),
        "raw_data": (9, bytes),
    },
    "Attribute": {"name": (1, str), "i": (3, int), "ints": (8, int)},
    "Node": {
        "input": (1, str),
        "output": (2, str),
        "name": (3, str),
        "op_type": (4, str),
        "attribute": (5, "Attribute"),
    },
    "Graph": {"node": (1, "Node"), "initializer": (5, "Tensor")},
    "Model": {"graph": (7, "Graph")},
}
_REPEATED_FIELDS = {
    "dims",
    "ints",
    "input",
    "output",
    "attribute",
    "node",
    "initializer",
}


def trim(model_bytes: bytes) -> bytes:
    """Rewrite the model so its final nodes process only the first tokens. Weights are unchanged."""
    model = _model_class().FromString(model_bytes)
    graph = model.graph
    producers = {name: node for node in graph.node for name in node.output}
    initializers = {tensor.name: tensor for tensor in graph.initializer}

    @cache
    def add_constant(value: int) -> str:
        data = value.to_bytes(8, "little", signed=True)
        name = f"first_tokens/{value}"
        return graph.initializer.add(
            dims=[1], data_type=_INT64, name=name, raw_data=data
        ).name

    @cache
    def slice_first_tokens(name: str, axis: int) -> str:
        if name in initializers and len(initializers[name].dims) < -axis:
            return name
        sliced_name = f"first_tokens/{axis}/{name}"
        if name in producers and (
            axes := _token_axes(producers[name], axis, initializers)
        ):
            inputs = [
                slice_first_tokens(*pair) for pair in zip(producers[name].input, axes)
            ]
            graph.node.append(producers[name])
            clone = graph.node[-1]
            clone.name, clone.output[0], clone.input[: len(inputs)] = (
                sliced_name,
                sliced_name,
                inputs,
            )
        else:
            slice_args = map(add_constant, (0, _KEPT_TOKENS, axis))
            graph.node.add(
                op_type="Slice", input=[name, *slice_args], output=[sliced_name]
            )
        return sliced_name

    graph.node.add(
        op_type="Identity",
        input=[slice_first_tokens(HIDDEN_STATE_OUTPUT, -2)],
        output=[HIDDEN_STATE_OUTPUT],
    )
    required_tensors = {HIDDEN_STATE_OUTPUT}
    for index in reversed(range(len(graph.node))):
        node = graph.node[index]
        if required_tensors.isdisjoint(node.output):
            del graph.node[index]
        else:
            required_tensors = required_tensors.difference(node.output).union(
                node.input
            )
    return model.SerializeToString()


def _token_axes(node, axis: int, initializers: dict) -> list[int]:
    """Map a node's output token axis to its leading inputs, or return [] if it may mix tokens."""
    attributes = {attribute.name: attribute for attribute in node.attribute}
    uses_last_axis = "axis" not in attributes or attributes["axis"].i == -1
    if len(node.output) > 1:
        return []
    if node.op_type in _ELEMENTWISE_OPS or (
        node.op_type in _AXIS_OPS and uses_last_axis
    ):
        return [axis] * len(node.input) if axis < -1 else []
    if node.op_type == "MatMul" and axis == -2:
        return [axis]
    if node.op_type == "Transpose" and "perm" in attributes:
        permutation = attributes["perm"].ints
        return [permutation[axis] - len(permutation)]
    if node.op_type == "Reshape" and node.input[1] in initializers:
        shape = np.frombuffer(initializers[node.input[1]].raw_data, "<i8")
        # A zero in the target shape preserves that input dimension.
        if len(shape) and not shape[: axis % len(shape) + 1].any():
            return [axis % len(shape)]
    return []


def _model_class() -> type:
    from google.protobuf import descriptor_pb2, message_factory

    field = descriptor_pb2.FieldDescriptorProto
    scalar_types = {
        int: field.TYPE_INT64,
        str: field.TYPE_STRING,
        bytes: field.TYPE_BYTES,
    }
    schema = descriptor_pb2.FileDescriptorProto(name="network.proto")
    for message_name, fields in _FIELDS.items():
        message = schema.message_type.add(name=message_name)
        for name, (number, kind) in fields.items():
            label = (
                field.LABEL_REPEATED
                if name in _REPEATED_FIELDS
                else field.LABEL_OPTIONAL
            )
            type_kwargs = (
                {"type": scalar_types[kind]}
                if kind in scalar_types
                else {"type_name": f".{kind}"}
            )
            message.field.add(name=name, number=number, label=label, **type_kwargs)
    return message_factory.GetMessages([schema])["Model"]
