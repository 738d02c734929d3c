"""Format conversations as training text, with the spans used to compute the loss."""

from loanloom.llm.chat.formats import CHATML, HEADER_STYLE, ChatFormat
from loanloom.llm.chat.formatting import format_conversations, with_turns_read_back
from loanloom.llm.chat.syntax import TemplateError

__all__ = [
    "CHATML",
    "HEADER_STYLE",
    "ChatFormat",
    "TemplateError",
    "format_conversations",
    "with_turns_read_back",
]
