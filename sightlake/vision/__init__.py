"""Small NumPy helpers that tasks call on one picture at a time.

A picture is a ``uint8`` array of height by width by 3, in blue, green, red order.
"""
