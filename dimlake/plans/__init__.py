"""Jobs and reports composed from the operators.

Each report function takes ``(spark, root)``, reads the source tables under
``root`` and returns a lazy DataFrame; its reference SQL, where the result
can be stated in SQL, sits beside it as a module constant.
"""
