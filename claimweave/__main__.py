from claimweave.cli import main

main()
