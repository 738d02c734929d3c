"""Chat format definitions: a template, its control strings and a regex for parsing its turns."""

from typing import NamedTuple


class ChatFormat(NamedTuple):
    """A chat format. ``turn_pattern`` is a regex that captures a turn's escaped role and text."""

    template: str
    controls: tuple[str, ...]
    turn_pattern: str


# The loss covers only the assistant's text.
CHATML = ChatFormat(
    r"""
    {%- for message in messages -%}
        {{ '<|im_start|>' }}{{ message.role | escape('\n') }}{{ '\n' }}
        {%- if message.role == 'assistant' -%}
            {% generation %}{{ message.content | escape }}{% endgeneration %}
        {%- else -%}
            {{ message.content | escape }}
        {%- endif -%}
        {{ '<|im_end|>' ~ '\n' }}
    {%- endfor -%}
    {%- if add_generation_prompt %}{{ '<|im_start|>assistant\n' }}{% endif -%}
    """,
    ("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    r"(?s)<\|im_start\|>([^\n]*)\n((?:[^<]++|<(?!\|im_end\|>))*+)<\|im_end\|>\n",
)

# The loss also covers the assistant's end-of-turn token, so the model learns when to stop.
HEADER_STYLE = ChatFormat(
    r"""
    {%- set before_role = '<|start_header_id|>' -%}
    {%- set after_role = '<|end_header_id|>\n\n' -%}
    <|begin_of_text|>
    {%- for message in messages -%}
        {%- set body = message.content | escape ~ '<|eot_id|>' -%}
        {{ before_role }}{{ message.role | escape }}{{ after_role }}
        {%- if message.role == 'assistant' -%}
            {% generation %}{{ body }}{% endgeneration %}
        {%- else -%}
            {{ body }}
        {%- endif -%}
    {%- endfor -%}
    {{- before_role ~ 'assistant' ~ after_role if add_generation_prompt -}}
    """,
    ("<|begin_of_text|>", "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>"),
    r"(?s)<\|start_header_id\|>(.*?)<\|end_header_id\|>\n\n(.*?)<\|eot_id\|>",
)
