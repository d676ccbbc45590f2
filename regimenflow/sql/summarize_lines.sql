SELECT * FROM @_summarized@
