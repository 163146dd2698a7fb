"""Jobs for the crew chat assistant: message routing, knowledge base maintenance and prompt building."""
