"""Travel times between roadside readers.

A *passage* is one vehicle moving from one reader, or *spot*, to the next. A *section* is a directed
pair of spots, and a *corridor* is one study: a list of spots and a list of sections.
"""
