"""Graph analytics on edge tables ``(src, dst)`` with integer node ids."""
